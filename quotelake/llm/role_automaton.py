"""A finite-state machine for valid chat role sequences, with minimum-cost repair of invalid ones."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np

# A state is the role of the last message.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}

_MATRIX_BATCH_SHAPE = (-1, len(STATES), len(STATES))
# Maps (current state, next role) to the roles of the empty messages that must be inserted between them.
_TRANSITION_INSERTIONS = {
    (START, SYSTEM): (),
    (START, USER): (),
    (START, ASSISTANT): ("user",),
    (SYSTEM, USER): (),
    (SYSTEM, ASSISTANT): ("user",),
    (USER, USER): ("assistant",),
    (USER, ASSISTANT): (),
    (ASSISTANT, USER): (),
    (ASSISTANT, ASSISTANT): ("user",),
}
# Maps a conversation's last state to the roles of the empty messages that must be appended to complete it.
_FINAL_INSERTIONS = {
    START: ("user", "assistant"),
    SYSTEM: ("user", "assistant"),
    USER: ("assistant",),
    ASSISTANT: (),
}


@dataclass(frozen=True)
class RepairCosts:
    """Integer cost of each repair operation. Relabelling costs the most by default because it misattributes text."""

    merge: int = 1
    insert: int = 2
    relabel: int = 3


class RepairStep(NamedTuple):
    """The repair for one turn: add the ``inserted`` messages, then assign ``role``. A terminal step has no role."""

    source: int
    target: int
    cost: int
    role: str | None
    inserted: tuple[str, ...] = ()
    is_merge: bool = False
    is_relabel: bool = False

    @property
    def opened(self) -> tuple[str, ...]:
        """The roles of the new messages that this step creates."""
        return (
            self.inserted
            if self.is_merge or self.role is None
            else (*self.inserted, self.role)
        )


class RoleAutomaton:
    """Finds minimum-cost paths through the valid states with the Viterbi algorithm. Tie-breaking is deterministic."""

    def __init__(self, costs: RepairCosts) -> None:
        self._steps = {
            input_role: _enumerate_repair_steps(input_role, costs)
            for input_role in (*ROLES.values(), None)
        }
        self._endings = [
            RepairStep(state, ASSISTANT, costs.insert * len(inserted), None, inserted)
            for state, inserted in _FINAL_INSERTIONS.items()
        ]

    def repair(
        self,
        roles: Sequence[str],
        entry_state: int = START,
        exit_state: int | None = None,
    ) -> list[RepairStep]:
        """Return the minimum-cost path to ``exit_state``, one step per role. If it is None, append a terminal step."""
        path_costs, backpointers = self._forward(roles, entry_state)
        path = [self._best_ending(path_costs)] if exit_state is None else []
        for best_steps in reversed(backpointers):
            path.append(best_steps[path[-1].source if path else exit_state])
        return path[::-1]

    def transfer_costs(self, roles: Sequence[str]) -> np.ndarray:
        """Return the matrix of minimum costs for ``roles`` by entry and exit state, with infinity where no path exists."""
        return np.array(
            [self._forward(roles, entry_state)[0] for entry_state in STATES], float
        )

    @staticmethod
    def joint_costs(matrices: np.ndarray) -> np.ndarray:
        """Combine the transfer cost matrices of consecutive segments by taking their min-plus product."""
        return reduce(
            lambda acc, matrix: (acc[:, :, None] + matrix).min(axis=1),
            matrices.reshape(_MATRIX_BATCH_SHAPE),
        )

    def entry_states(
        self, matrices: np.ndarray, entry_state: int, exit_state: int | None
    ) -> list[int]:
        """Return each segment's entry state on the minimum-cost path, given transfer costs and endpoints as in :meth:`repair`."""
        path_costs = np.where(np.array(STATES) == entry_state, 0, math.inf)
        backpointers = []
        for matrix in matrices.reshape(_MATRIX_BATCH_SHAPE):
            candidate_costs = path_costs[:, None] + matrix
            path_costs = candidate_costs.min(axis=0)
            backpointers.append(candidate_costs.argmin(axis=0).tolist())
        states = [
            self._best_ending(path_costs).source if exit_state is None else exit_state
        ]
        for predecessors in reversed(backpointers):
            states.append(predecessors[states[-1]])
        return states[:0:-1]

    def _best_ending(self, path_costs: Sequence[float]) -> RepairStep:
        return min(self._endings, key=lambda step: path_costs[step.source] + step.cost)

    def _forward(
        self, roles: Sequence[str], entry_state: int
    ) -> tuple[list[float], list[dict[int, RepairStep]]]:
        """Run the forward pass, returning the minimum cost of reaching each state and the backpointers for each turn."""
        path_costs = [0 if state == entry_state else math.inf for state in STATES]
        backpointers = []
        for role in roles:
            next_costs = [math.inf] * len(STATES)
            best_steps = {}
            for step in self._steps.get(role, self._steps[None]):
                if (candidate_cost := path_costs[step.source] + step.cost) < next_costs[
                    step.target
                ]:
                    next_costs[step.target], best_steps[step.target] = (
                        candidate_cost,
                        step,
                    )
            path_costs = next_costs
            backpointers.append(best_steps)
        return path_costs, backpointers


def _enumerate_repair_steps(
    input_role: str | None, costs: RepairCosts
) -> list[RepairStep]:
    """List all steps for a turn with ``input_role``: merging it into the previous message or starting a new one."""

    def build_step(
        source: int, target: int, inserted: tuple[str, ...], is_merge: bool
    ) -> RepairStep:
        is_relabel = ROLES[target] != input_role
        cost = (
            costs.merge * is_merge
            + costs.insert * len(inserted)
            + costs.relabel * is_relabel
        )
        return RepairStep(
            source, target, cost, ROLES[target], inserted, is_merge, is_relabel
        )

    merge_steps = [build_step(state, state, (), is_merge=True) for state in ROLES]
    return merge_steps + [
        build_step(*transition, inserted, is_merge=False)
        for transition, inserted in _TRANSITION_INSERTIONS.items()
    ]

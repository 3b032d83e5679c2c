"""Test conversation formatting, and compare role repair with a brute-force search. Conversations are synthetic."""

import math
import random
import re
from functools import cache
from itertools import product

import pytest
from pyspark.sql.functions import lit

from quotelake.llm import queries
from quotelake.llm.chat import ChatTemplate, format_conversations
from quotelake.llm.role_automaton import RepairCosts, RoleAutomaton
from tests.llm.corpora import SCHEMAS, prose, read_arrow
from tests.samples import collect_sorted_rows, table

ROLES = ("system", "user", "assistant")
COMPACT_TEMPLATE = ChatTemplate(opening="<{role}>", closing="|", separator="+")


def is_valid_role_sequence(roles):
    return re.fullmatch("s?(ua)+", "".join(role[0] for role in roles))


def brute_force_min_cost(roles, costs):
    """Return the minimum cost of a valid role sequence by trying every merge, relabel and insertion."""

    @cache
    def min_remaining_cost(turn_idx, role_sequence, insertions, can_merge):
        if not re.fullmatch("s?(ua)*u?", role_sequence):
            return math.inf
        candidate_costs = [
            (
                0
                if turn_idx == len(roles) and is_valid_role_sequence(role_sequence)
                else math.inf
            )
        ]
        for role in ROLES:
            if insertions < 2:
                candidate_costs.append(
                    costs.insert
                    + min_remaining_cost(
                        turn_idx, role_sequence + role[0], insertions + 1, False
                    )
                )
            if turn_idx < len(roles):
                relabel_cost = costs.relabel * (role != roles[turn_idx])
                candidate_costs.append(
                    relabel_cost
                    + min_remaining_cost(turn_idx + 1, role_sequence + role[0], 0, True)
                )
                if can_merge and role_sequence[-1] == role[0]:
                    candidate_costs.append(
                        relabel_cost
                        + costs.merge
                        + min_remaining_cost(turn_idx + 1, role_sequence, 0, True)
                    )
        return min(candidate_costs)

    return min_remaining_cost(0, "", 0, False)


@pytest.mark.parametrize(
    "costs", [RepairCosts(), RepairCosts(5, 1, 4), RepairCosts(3, 4, 1)]
)
def test_repair_is_valid_and_optimal_for_all_short_conversations(costs):
    automaton = RoleAutomaton(costs)
    for roles in (
        roles
        for length in range(1, 6)
        for roles in product((*ROLES, "tool"), repeat=length)
    ):
        steps = automaton.repair(roles)
        assert is_valid_role_sequence([role for step in steps for role in step.opened])
        assert sum(step.cost for step in steps) == brute_force_min_cost(roles, costs)


def test_formats_edge_case_conversations(spark):
    long_text = prose(1, 30_000)
    rows = [
        *[
            (1, 0, " Human ", "a"),
            (1, 1, "user", "b"),
            (1, 2, "AI", "😀"),
            (1, 2, "assistant", "😀"),
        ],
        *[(2, 5, "assistant", "c"), (2, None, "user", None)],
        *[(3, 0, "system", "d"), (3, 1, None, "e"), (3, 2, "assistant", long_text)],
        *[(4, 0, "user", "g"), (4, 0, "system", "f"), (None, 0, "user", "h")],
    ]
    turns_df = table(spark, rows, SCHEMAS["conversations"]).withColumns(
        {"part": lit(9), "count": lit("extra")}
    )
    formatted_df = format_conversations(turns_df, template=COMPACT_TEMPLATE)
    assert collect_sorted_rows(
        formatted_df,
        "conv_id",
        "part",
        "text",
        "n_merged",
        "n_relabelled",
        "n_inserted",
        "cost",
    ) == [
        (1, 0, "<user>a+b|<assistant>😀|", 1, 0, 0, 1),
        (2, 0, "<user>|<assistant>c|<user>|<assistant>|", 0, 0, 2, 4),
        (3, 0, f"<system>d|<user>e|<assistant>{long_text}|", 0, 1, 0, 3),
        (4, 0, "<system>f|<user>g|<assistant>|", 0, 0, 1, 2),
    ]
    assistant_texts = {
        row.conv_id: [row.text[start:end] for start, end in row.assistant_spans]
        for row in formatted_df.collect()
    }
    assert assistant_texts == {1: ["😀"], 2: ["c"], 3: [long_text], 4: []}


def test_splitting_conversation_into_parts_preserves_repair_cost(spark):
    rng = random.Random(0)
    costs = RepairCosts(merge=3, insert=4, relabel=2)
    roles = {
        conv_id: rng.choices((*ROLES, None), k=length)
        for conv_id, length in enumerate((400, 7, 8, 30))
    }
    rows = [
        (key, 1_000 * turn, role, f"t{turn}")
        for key, conv_roles in roles.items()
        for turn, role in enumerate(conv_roles)
    ]
    turns_df = table(
        spark, rng.sample(rows, len(rows)) + rows[:50], SCHEMAS["conversations"]
    )
    parts = (
        format_conversations(turns_df, costs, COMPACT_TEMPLATE, turns_per_part=7)
        .toPandas()
        .sort_values("part")
    )
    assert parts.n_turns.max() == 7
    for conv_id, conv_parts in parts.groupby("conv_id"):
        text = "".join(conv_parts.text)
        assert conv_parts.cost.sum() == sum(
            step.cost for step in RoleAutomaton(costs).repair(roles[conv_id])
        )
        assert re.fullmatch(r"(<\w+>[t0-9+]*\|)+", text) and is_valid_role_sequence(
            re.findall(r"<(\w+)>", text)
        )
        assert re.findall(r"t(\d+)", text) == [
            str(turn) for turn in range(len(roles[conv_id]))
        ]


def test_repaired_sample_conversations_are_valid_and_preserve_all_turns(
    spark, export_dir
):
    conversations_by_id = {
        row.conv_id: row
        for row in queries.repaired_conversations(spark, export_dir).collect()
    }
    assert all(
        is_valid_role_sequence(row.roles) for row in conversations_by_id.values()
    )
    for turn in read_arrow(export_dir, "conversations").to_pylist():
        assert (
            f"<|im_start|>{turn['role']}\n{turn['text']}<|im_end|>\n"
            in conversations_by_id[turn["conv_id"]].text
        )

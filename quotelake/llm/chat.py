"""Repair conversation roles at minimum cost and render the conversations for training.

A valid conversation is an optional system message followed by alternating user and assistant messages, ending with
the assistant. This is modelled as an automaton whose state is the last role. Each turn is kept, relabelled or merged
into the previous message, and empty messages may be inserted. Dynamic programming finds the minimum-cost valid path.

The costs of a sequence of turns form a state transition matrix, and these matrices compose by min-plus product. A
conversation of any length is therefore split into bounded *parts*, each summarised by its matrix. The minimum-cost
path through the matrices fixes the state at each boundary, so parts are repaired independently and still optimally.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    floor,
    isnull,
    lit,
    lower,
    map_from_arrays,
    sort_array,
    struct,
    trim,
    try_element_at,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from quotelake.llm.arrays import from_list_array
from quotelake.llm.role_automaton import START, RepairCosts, RoleAutomaton, RepairStep
from quotelake.operators.ordering import with_row_number
from quotelake.sources.scratch import materialize, materialize_with_metrics

TURNS_PER_PART = 256

# Maps alternative role names to the three canonical roles.
ROLE_ALIASES = {
    "developer": "system",
    "human": "user",
    "prompter": "user",
    "ai": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

_RENDERED_TYPE = pa.struct(
    {
        "n_turns": pa.int32(),
        "n_merged": pa.int32(),
        "n_relabelled": pa.int32(),
        "n_inserted": pa.int32(),
        "cost": pa.int64(),
        "roles": pa.list_(pa.string()),
        "text": pa.string(),
        "assistant_spans": pa.list_(
            pa.struct({"start": pa.int32(), "end": pa.int32()})
        ),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """The message prefix (with a ``{role}`` placeholder), the message suffix and the separator for merged turns."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    separator: str = "\n\n"


def format_conversations(
    turns: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair and render ``turns`` (``conv_id``, ``turn``, ``role``, ``text``); one row per ``conv_id`` and ``part``.

    A conversation of up to ``turns_per_part`` turns has only part 0; for a longer one, concatenate the ``text`` of its
    parts in order. Each row also has its repair counts and ``cost``, the ``roles`` of the messages it opens, and the
    ``assistant_spans`` to train on, as end-exclusive code point offsets. The spans never cover inserted messages.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and a hash of the text. Duplicate turns are
    dropped. Null text is treated as empty. Role matching ignores case and surrounding spaces; a null or unknown role
    is always relabelled. Rows with a null ``conv_id`` are dropped, and other columns are ignored.
    """
    automaton = RoleAutomaton(costs)
    normalised_turns = _normalise_turns(turns)
    turn_counts = normalised_turns.groupBy("conv_id").count()
    long_conv_ids, metrics = materialize_with_metrics(
        turn_counts.where(col("count") > turns_per_part).select("conv_id")
    )
    short_convs = _collect_turns(
        normalised_turns.join(long_conv_ids, "conv_id", "left_anti"), "conv_id"
    ).withColumn("part", lit(0))
    parts = _with_default_boundary_states(short_convs)
    if metrics["rows"]:
        parts = parts.unionByName(
            _split_long_conversations(
                normalised_turns.join(long_conv_ids, "conv_id", "left_semi"),
                automaton,
                turns_per_part,
            )
        )

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[start : start + 256]
            for batch in batches
            for start in range(0, len(batch), 256)
        ):
            rendered = [
                _render_part(
                    automaton.repair(row["roles"], row["entry"], row["exit"]),
                    row,
                    template,
                )
                for row in batch.select(["roles", "texts", "entry", "exit"]).to_pylist()
            ]
            columns = [
                batch["conv_id"],
                batch["part"],
                *pa.array(rendered, _RENDERED_TYPE).flatten(),
            ]
            yield pa.record_batch(columns, ["conv_id", "part", *_RENDERED_TYPE.names])

    schema = StructType(
        [
            *parts.select("conv_id", "part").schema,
            *from_arrow_schema(pa.schema(_RENDERED_TYPE)),
        ]
    )
    return parts.mapInArrow(render_batches, schema)


def _normalise_turns(turns: DataFrame) -> DataFrame:
    role = coalesce(lower(trim(col("role").cast("string"))), lit(""))
    aliases = map_from_arrays(lit(list(ROLE_ALIASES)), lit(list(ROLE_ALIASES.values())))
    return turns.where(col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        coalesce(try_element_at(aliases, role), role).alias("role"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )


def _turn_sort_keys() -> list[Column]:
    return [isnull("turn"), col("turn"), col("role"), xxhash64("text")]


def _collect_turns(turns: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` into one row per part, with the ``roles`` and ``texts`` of its distinct turns in order."""
    sorted_turns = sort_array(collect_set(struct(*_turn_sort_keys(), "text"))).alias(
        "turns"
    )
    # The explicit repartition lets Spark apply skew handling to the upstream join for very long conversations.
    parts = turns.repartition(*keys).groupBy(*keys).agg(sorted_turns)
    return parts.select(
        *keys, col("turns.role").alias("roles"), col("turns.text").alias("texts")
    )


def _split_long_conversations(
    turns: DataFrame, automaton: RoleAutomaton, turns_per_part: int
) -> DataFrame:
    """Split long conversations into parts, each with its entry and exit state on the minimum-cost path."""

    def compute_cost_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrices = [
                automaton.transfer_costs(roles).ravel()
                for roles in batch["roles"].to_pylist()
            ]
            yield batch.drop_columns("roles").append_column(
                "matrix", pa.array(matrices, pa.list_(pa.float64()))
            )

    numbered_turns = with_row_number(
        turns.distinct(), "position", _turn_sort_keys(), ["conv_id"]
    )
    part = floor((col("position") - 1) / turns_per_part).cast("int")
    parts = materialize(
        _collect_turns(numbered_turns.withColumn("part", part), "conv_id", "part")
    )
    key_ddl = parts.select("conv_id", "part").schema.toDDL()
    cost_matrices = parts.drop("texts").mapInArrow(
        compute_cost_matrices, f"{key_ddl}, matrix array<double>"
    )
    return parts.join(
        _resolve_boundary_states(cost_matrices, automaton, max(turns_per_part, 2)),
        ["conv_id", "part"],
    )


def _resolve_boundary_states(
    cost_matrices: DataFrame, automaton: RoleAutomaton, fan_in: int
) -> DataFrame:
    """Compute each part's ``entry`` and ``exit`` state from its ``matrix``. A conversation's last exit is null.

    No group holds more than ``fan_in`` matrices. Each bundle of that size is multiplied into one part of a shorter
    conversation, which is solved recursively to give the boundary states of each bundle.
    """

    def multiply_matrices(bundle: pa.Table) -> pa.Table:
        product = automaton.joint_costs(
            from_list_array(bundle.sort_by("part")["matrix"])[0]
        )
        return pa.table(
            {
                "conv_id": bundle["conv_id"][:1],
                "part": bundle["bundle"][:1],
                "matrix": [product.ravel()],
            }
        )

    def assign_states(bundle: pa.Table) -> pa.Table:
        bundle = bundle.sort_by("part")
        entry_state = bundle["entry"][0].as_py()
        exit_state = bundle["exit"][0].as_py()
        entry_states = automaton.entry_states(
            from_list_array(bundle["matrix"])[0], entry_state, exit_state
        )
        part_states = bundle.select(["conv_id", "part"]).append_column(
            "entry", pa.array(entry_states, pa.int32())
        )
        return part_states.append_column(
            "exit", pa.array([*entry_states[1:], exit_state], pa.int32())
        )

    bundled_df = cost_matrices.withColumn(
        "bundle", floor(col("part") / fan_in).cast("int")
    )
    bundled_df, metrics = materialize_with_metrics(
        bundled_df, last_bundle=F.max("bundle")
    )
    with_states = _with_default_boundary_states(bundled_df)
    if metrics["last_bundle"]:
        bundle_matrices = bundled_df.groupBy("conv_id", "bundle").applyInArrow(
            multiply_matrices, cost_matrices.schema
        )
        bundle_states = _resolve_boundary_states(
            bundle_matrices, automaton, fan_in
        ).withColumnRenamed("part", "bundle")
        with_states = bundled_df.join(bundle_states, ["conv_id", "bundle"])
    schema = with_states.select("conv_id", "part", "entry", "exit").schema.toNullable()
    return materialize(
        with_states.groupBy("conv_id", "bundle").applyInArrow(assign_states, schema)
    )


def _with_default_boundary_states(df: DataFrame) -> DataFrame:
    return df.withColumns({"entry": lit(START), "exit": lit(None).cast("int")})


def _render_part(steps: list[RepairStep], part: dict, template: ChatTemplate) -> dict:
    """Render one part's output columns. A message is closed only when the next one opens, so it can span parts."""
    fragments, roles, spans, offset = [], [], [], 0
    is_open = part["entry"] != START
    for step, text in zip(steps, [*part["texts"], ""], strict=False):
        prefix = template.separator if step.is_merge else ""
        for role in step.opened:
            prefix += template.closing * is_open + template.opening.format(role=role)
            is_open = True
        roles += step.opened
        fragments += [prefix, text]
        offset += len(prefix) + len(text)
        if step.role == "assistant" and text:
            spans.append((offset - len(text), offset))
    return {
        "n_turns": len(part["texts"]),
        "n_merged": sum(step.is_merge for step in steps),
        "n_relabelled": sum(step.is_relabel for step in steps),
        "n_inserted": sum(len(step.inserted) for step in steps),
        "cost": sum(step.cost for step in steps),
        "roles": roles,
        "text": "".join(fragments) + template.closing * (part["exit"] is None),
        "assistant_spans": spans,
    }

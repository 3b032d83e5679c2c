"""PII detection by bootstrapping from rule-based matches (see ``pii_rules``).

Email addresses, IP addresses, card numbers and phone numbers are the seeds. Context patterns are extracted from the
words around each seed and candidate identifier. Patterns and distinct values form a bipartite graph that is scored
iteratively: a pattern's confidence comes from the values it matches, and a value's from its best trusted pattern. For
example, "reach me at _" is learned from email addresses and then matches usernames, whose other contexts are learned in
the next iteration.

Pattern-value pairs are deduplicated, so duplicate rows and boilerplate do not inflate confidence.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    lower,
    pandas_udf,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quotelake.llm.corpus import select_texts, unique_column_name, update_text
from quotelake.llm.pii_rules import (
    RULE_KINDS,
    IDENTIFIER_HINT_PATTERN,
    extract_context_patterns,
    find_candidate_identifiers,
    find_rule_spans,
)
from quotelake.llm.sparse_joins import left_join_findings
from quotelake.llm.words import text_blocks
from quotelake.sources.scratch import materialize, materialize_with_metrics

LEARNED_KIND = "identifier"
KINDS = (*RULE_KINDS, LEARNED_KIND)

_MENTION_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "kind": pa.string(),
        "value": pa.string(),
        "patterns": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Confidence threshold, smoothing and iteration limit for bootstrapping.

    A pattern's confidence is the summed confidence of its distinct values, divided by their count plus the smoothing
    term ``doubt``. A pattern is trusted once it reaches ``min_confidence``, which takes at least five seeds with the
    defaults. Confidence decays with each iteration, and ``max_turns`` caps the iterations to limit semantic drift.
    """

    min_confidence: float = 0.7
    doubt: float = 2.0
    max_turns: int = 3


@dataclass(frozen=True)
class Lexicon:
    """The trusted ``patterns`` and the hashed ``values`` classified as PII, each with its ``confidence``."""

    patterns: DataFrame
    values: DataFrame


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per seed or candidate identifier: ``doc_id``, ``start``, ``end``, ``kind`` (null unless a seed),
    context ``patterns``, and ``value``, which is hashed to keep raw PII values out of scratch tables.
    """

    def extract_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            rows = []
            for doc_id, text in zip(
                block.rows["doc_id"].to_pylist(), block.texts(), strict=True
            ):
                seeds = find_rule_spans(text)
                for span in (*seeds, *find_candidate_identifiers(text, seeds)):
                    rows.append(
                        (
                            doc_id,
                            *span,
                            text[span.start : span.end],
                            extract_context_patterns(text, span),
                        )
                    )
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_MENTION_SCHEMA))
            )

    mentions = (
        select_texts(docs)
        .where(col("text").rlike(IDENTIFIER_HINT_PATTERN))
        .mapInArrow(extract_mentions, from_arrow_schema(_MENTION_SCHEMA))
    )
    return materialize(mentions.withColumn("value", xxhash64(lower("value"))))


def bootstrap_lexicon(
    mentions: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> Lexicon:
    """Score the pattern-value graph until no new values are found, for at most ``config.max_turns`` iterations."""
    edges = materialize(
        mentions.select(explode("patterns").alias("pattern"), "value").distinct()
    )
    seeds = mentions.where(col("kind").isNotNull()).select(
        "value", lit(1.0).alias("confidence")
    )
    values = materialize(seeds.distinct())
    patterns = edges.select("pattern", lit(1.0).alias("confidence")).limit(0)
    for _ in range(config.max_turns):
        pattern_scores = edges.join(values, "value", "left").groupBy("pattern")
        pattern_scores = pattern_scores.agg(
            (F.sum("confidence") / (count("*") + config.doubt)).alias("confidence")
        )
        # Round so that the comparison does not depend on floating-point summation order.
        patterns = materialize(
            pattern_scores.where(F.round("confidence", 9) >= config.min_confidence)
        )
        value_scores = (
            edges.join(patterns, "pattern")
            .groupBy("value")
            .agg(F.max("confidence").alias("confidence"))
        )
        new_values, metrics = materialize_with_metrics(
            value_scores.join(values, "value", "left_anti")
        )
        if not metrics["rows"]:
            break
        values = values.union(new_values)
    return Lexicon(patterns, values)


def find_pii(docs: DataFrame, config: BootstrapConfig = BootstrapConfig()) -> DataFrame:
    """Return one row per document that contains PII, with its ``spans`` sorted by start and then by ``KINDS`` order.

    A span has a ``kind``, a ``start`` and an exclusive ``end``, in code points. Every rule match is reported. A learned
    value is reported wherever it occurs, even outside a trusted pattern.
    """
    mentions = find_mentions(docs)
    learned_mentions = mentions.where(col("kind").isNull()).join(
        bootstrap_lexicon(mentions, config).values, "value", "left_semi"
    )
    pii_mentions = mentions.where(col("kind").isNotNull()).unionByName(
        learned_mentions.withColumn("kind", lit(LEARNED_KIND))
    )
    sorted_spans = sort_array(
        collect_set(
            struct(
                "start", array_position(lit(list(KINDS)), col("kind")), "kind", "end"
            )
        )
    )
    spans = transform(
        sorted_spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return pii_mentions.groupBy("doc_id").agg(spans.alias("spans"))


def build_pii_report(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return the ``spans`` from :func:`find_pii` for every row of ``docs``, with an empty array if there are none."""
    report = (
        select_texts(docs)
        .select("doc_id")
        .join(find_pii(docs, config), "doc_id", "left")
    )
    return report.withColumn("spans", coalesce("spans", array()))


def redact_pii(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each PII span with its kind, such as ``[EMAIL]``. Overlapping spans merge and use the first kind."""

    @pandas_udf("string")
    def redact_udf(texts: pd.Series, span_lists: pd.Series) -> pd.Series:
        decoded = (text and text.decode(errors="replace") for text in texts)
        return pd.Series(
            [
                text and _redact(text, spans)
                for text, spans in zip(decoded, span_lists, strict=True)
            ]
        )

    spans_col = unique_column_name(docs, "spans")
    docs_with_spans = left_join_findings(docs, find_pii(docs, config), spans_col)
    has_spans = col(spans_col).isNotNull()
    return update_text(
        docs_with_spans,
        has_spans,
        redact_udf(when(has_spans, col("text").cast("binary")), spans_col),
    ).drop(spans_col)


def _redact(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])

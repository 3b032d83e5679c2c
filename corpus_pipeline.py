"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the corpus directory (see ``quotelake.llm.queries``).
Its result is materialized as Parquet before the next stage starts, so losing an executor never recomputes more than
part of one stage. Edge cases follow ``quotelake.llm``: null texts are treated as empty, rows without an id are
dropped, duplicate rows are kept or dropped together, and extra columns are passed through up to the last stage.
"""

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from quotelake.llm.corpus import read_table
from quotelake.llm.decontamination import drop_contaminated
from quotelake.llm.jaccard_join import drop_near_duplicates
from quotelake.llm.packing import SequenceLimits, pack_pieces
from quotelake.llm.pii import redact_pii
from quotelake.llm.tokenization import tokenize_into_pieces, resolve_tokenizer_path
from quotelake.llm.toxicity import drop_toxic, train_toxicity
from quotelake.session import build_session, temporary_setting
from quotelake.sources.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

BATCH_BYTES = 4 * 2**20


def in_small_batches(stage: Stage) -> Stage:
    """Cap a stage's Arrow batches at a few megabytes, because both the JVM and Python hold each batch off-heap."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        with temporary_setting(
            spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
        ):
            return stage(spark, docs, sf_dir)

    return run_stage


@in_small_batches
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels")))


@in_small_batches
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or the whole item if it is shorter."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@in_small_batches
def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No documents are dropped."""
    return redact_pii(docs)


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 2,048-token sequence."""
    limits = SequenceLimits()
    return pack_pieces(
        tokenize_into_pieces(
            docs, resolve_tokenizer_path(), limits.tokens, word_by_word=True
        ),
        limits,
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("corpus", help="path or URI of the corpus folder")
    parser.add_argument("output", help="new folder for the packed pieces as Parquet")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()

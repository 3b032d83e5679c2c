"""Queries that run each operator with production settings over the full tables of a corpus directory.

The directory holds ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text), ``labels`` (doc_id,
toxic), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text), each as ``<name>.parquet``.
Lists and token ids are reported as digests, so that two runs can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
)

from quotelake.jobs.concurrency import concurrently
from quotelake.llm.capture_index import build_capture_index
from quotelake.llm.chat import format_conversations
from quotelake.llm.corpus import in_fold, read_table
from quotelake.llm.decontamination import build_contamination_report
from quotelake.llm.jaccard_join import JaccardJoinConfig, find_similar_documents
from quotelake.llm.packing import SequenceLimits, pack_pieces
from quotelake.llm.pii import LEARNED_KIND, build_pii_report
from quotelake.llm.pii_rules import RULE_KINDS
from quotelake.llm.quality_classifier import score_quality, train_quality_classifier
from quotelake.llm.quality_rules import detect_quality_outliers
from quotelake.llm.tokenization import tokenize_into_pieces, resolve_tokenizer_path
from quotelake.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity, train_toxicity
from quotelake.llm.warc import read_archives, write_archives
from quotelake.sources.scratch import eager_shuffle_cleanup, new_scratch_path


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and the benchmark items it matches."""
    docs = read_table(spark, corpus_dir, "documents")
    report_df = build_contamination_report(
        docs, read_table(spark, corpus_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("items").cast("array<string>")), ",")
    return report_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_predictions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's toxicity with a model trained on the labels of two thirds of the documents."""
    docs = read_table(spark, corpus_dir, "documents")
    is_held_out = in_fold(3, 1)
    model = train_toxicity(
        docs, read_table(spark, corpus_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def quality_outliers(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's statistics, base rule result, and outlier result within its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results_df = detect_quality_outliers(read_table(spark, corpus_dir, "documents"))
    return results_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack tokenized document pieces into 2,048-token sequences and return the position of each piece."""
    docs = read_table(spark, corpus_dir, "documents")
    limits = SequenceLimits()
    pieces_df = tokenize_into_pieces(
        docs, resolve_tokenizer_path(), limits.tokens, word_by_word=True
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), limits
    )


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII spans, both rule-based matches and identifiers learned by bootstrapping."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    return build_pii_report(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ),
        sha2(serialize_spans(filter_spans(*RULE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        size(filter_spans(LEARNED_KIND)).cast("long").alias("n_learned"),
    )


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared scratch directory, read them back, and build one capture index."""
    manifest = write_archives(
        read_table(spark, corpus_dir, "pages"), new_scratch_path(spark, "warc")
    )
    record_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return build_capture_index(read_archives(manifest)).select(
        *record_cols, "url_key", "position", "capture_no", "n_captures"
    )


def weak_label_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score from a weakly supervised classifier, along with its weak label."""
    docs = read_table(spark, corpus_dir, "documents")
    classifier = train_quality_classifier(docs)
    scored_df = score_quality(docs, classifier.scorer).join(
        classifier.weak_labels, "doc_id"
    )
    return scored_df.select(
        "doc_id", "score", (col("score") >= 0.5).alias("kept"), "weak_label"
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    return find_similar_documents(
        read_table(spark, corpus_dir, "documents"),
        JaccardJoinConfig(width=4, threshold=0.85),
    ).groups


def repaired_conversations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Repair each conversation's role sequence and format it for training."""
    return format_conversations(read_table(spark, corpus_dir, "conversations"))

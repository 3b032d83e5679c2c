"""Detect and remove benchmark contamination in training documents, using only built-in Spark functions.

Texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A
benchmark *n-gram* is ``width`` consecutive words of an item, or all its words if it has fewer. The n-gram hashes are
broadcast and probed at every word position of every document. Only candidate matches are shuffled, and they are
verified against the actual words, so hash collisions cannot cause false positives.

An item with no words has no n-grams. An item with a null id still matches but is not listed in ``items``. Duplicate
items and duplicate document rows do not affect counts; every document row is reported.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    get,
    least,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from quotelake.llm.corpus import select_texts, unique_column_name, update_text
from quotelake.llm.sparse_joins import (
    KeyFilter,
    left_join_findings,
    anti_join_documents,
)
from quotelake.sources.scratch import materialize_with_metrics

NGRAM_SIZE = 10
# Each hash is eight bytes. Benchmarks with more n-grams fall back to a Bloom filter of bounded size.
MAX_BROADCAST_HASHES = 4_000_000

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_WORD_WITH_SEPARATORS_PATTERN = f"{_WORD_PATTERN}[{_SEPARATORS}]*"
_LEADING_SEPARATORS_PATTERN = f"^[{_SEPARATORS}]*"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = NGRAM_SIZE,
    max_broadcast: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Return one row per document that contains an n-gram from ``benchmark`` (``item_id``, ``text``).

    ``spans`` lists the matched ranges as 0-based word positions with ``end`` exclusive, sorted and merged where they
    overlap or are adjacent. ``items`` lists the sorted ids of the matching benchmark items.
    """
    benchmark_ngrams, metrics = materialize_with_metrics(
        _extract_benchmark_ngrams(benchmark, width), lengths=collect_set("length")
    )
    doc_ngrams = _extract_document_ngrams(
        select_texts(docs), sorted(metrics["lengths"]) or [width]
    )
    if metrics["rows"] <= max_broadcast:
        candidates = doc_ngrams.join(
            broadcast(benchmark_ngrams.select("hash")), "hash", "left_semi"
        )
    else:
        candidates = KeyFilter.of(benchmark_ngrams, "hash", metrics["rows"]).possible(
            doc_ngrams, "hash"
        )
    phrase = array_join(F.slice("words", col("start") + 1, col("length")), " ")
    matches = candidates.select("doc_id", "start", phrase.alias("phrase")).join(
        benchmark_ngrams, "phrase"
    )
    span = struct("start", (col("start") + col("length")).alias("end"))
    matches_by_doc = matches.groupBy("doc_id").agg(
        collect_set(span).alias("spans"), collect_set("items").alias("items")
    )
    positions = flatten(
        transform("spans", lambda hit: sequence(hit["start"], hit["end"] - 1))
    )
    positions_by_doc = matches_by_doc.select(
        "doc_id", _sorted_set(positions).alias("positions"), "items"
    )
    return positions_by_doc.select(
        "doc_id",
        _positions_to_spans(col("positions")).alias("spans"),
        _sorted_set(flatten("items")).alias("items"),
    )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, width: int = NGRAM_SIZE
) -> DataFrame:
    """Report each document's ``n_words``, ``n_hit``, ``spans`` and ``items``.

    ``spans`` and ``items`` come from :func:`find_contamination` and are empty for uncontaminated documents.
    """
    word_counts = select_texts(docs).select(
        "doc_id", regexp_count("text", lit(_WORD_PATTERN)).cast("long").alias("n_words")
    )
    spans = coalesce("spans", array())
    n_hit = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
    return word_counts.join(
        find_contamination(docs, benchmark, width), "doc_id", "left"
    ).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        spans.alias("spans"),
        coalesce("items", array()).alias("items"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = NGRAM_SIZE
) -> DataFrame:
    """Drop the rows of ``docs`` that contain any benchmark n-gram."""
    return anti_join_documents(docs, find_contamination(docs, benchmark, width))


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, width: int = NGRAM_SIZE
) -> DataFrame:
    """Remove each matched word and its trailing separators from ``docs``, preserving all other characters."""
    spans_col = unique_column_name(docs, "spans")
    docs_with_spans = left_join_findings(
        docs,
        find_contamination(docs, benchmark, width).select("doc_id", "spans"),
        spans_col,
    )

    def is_clean(_: Column, position: Column) -> Column:
        return ~exists(
            spans_col,
            lambda span: (span["start"] <= position) & (position < span["end"]),
        )

    clean_words = F.filter(
        regexp_extract_all("text", lit(_WORD_WITH_SEPARATORS_PATTERN), 0), is_clean
    )
    clean_text = concat(
        regexp_extract("text", _LEADING_SEPARATORS_PATTERN, 0),
        array_join(clean_words, ""),
    )
    return update_text(docs_with_spans, col(spans_col).isNotNull(), clean_text).drop(
        spans_col
    )


def _tokenize_words(texts: DataFrame, id_col: str) -> DataFrame:
    """Return each text's ``id_col``, its normalised ``words`` and their ``hashes``."""
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    # explode(array(...)) tokenizes once; Spark would inline a plain projection into downstream filters.
    tokenized_df = texts.select(
        id_col,
        explode(array(regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0))).alias(
            "words"
        ),
    )
    return tokenized_df.withColumn(
        "hashes", transform("words", lambda word: xxhash64(word))
    )


def _explode_ngrams(tokenized_df: DataFrame) -> DataFrame:
    """Return one row per n-gram of ``length`` words, with its ``start`` position and ``hash``."""
    last_start = size("words") - col("length")
    ngrams = tokenized_df.withColumn(
        "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )
    return ngrams.withColumn(
        "hash", xxhash64(F.slice("hashes", col("start") + 1, col("length")))
    )


def _extract_document_ngrams(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """Return every document n-gram of each of the given lengths."""
    return _explode_ngrams(
        _tokenize_words(texts, "doc_id").withColumn("length", explode(lit(lengths)))
    )


def _extract_benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    """Return the distinct benchmark n-grams: ``phrase``, ``length``, ``hash`` and the ``items`` containing each."""
    items = _tokenize_words(benchmark, "item_id").withColumn(
        "length", least(size("words"), lit(width))
    )
    phrase = array_join(F.slice("words", col("start") + 1, col("length")), " ")
    ngrams = _explode_ngrams(items.filter(size("words") > 0))
    return ngrams.groupBy(phrase.alias("phrase"), "length", "hash").agg(
        array_sort(collect_set("item_id")).alias("items")
    )


def _sorted_set(values: Column) -> Column:
    return sort_array(array_distinct(values))


def _positions_to_spans(positions: Column) -> Column:
    """Collapse sorted, distinct positions into end-exclusive spans of consecutive positions."""
    run_starts = F.filter(
        positions, lambda pos, index: ~get(positions, index - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(
        positions, lambda pos, index: ~get(positions, index + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        run_starts,
        run_ends,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )

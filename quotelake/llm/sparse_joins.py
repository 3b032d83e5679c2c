"""Bloom filter joins between documents and sparse findings that avoid shuffling the text of most unmatched documents.

The ids of the findings are added to a size-bounded Bloom filter, which is broadcast. Documents that the filter rules
out skip the shuffle, and the remaining candidates go through an exact join. A saturated filter only sends more false
positives to that join, so it never affects the results. Only built-in Spark functions are used.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from quotelake.llm.corpus import drop_null_ids
from quotelake.sources.scratch import materialize, materialize_with_metrics

# Words are 64 bits, so the bit array is at most 16 MB: enough for a 10% false positive rate with 25 million keys.
MAX_FILTER_WORDS = 2**21
_KEYS_PER_WORD = 3
_BITS_PER_KEY = 3


@dataclass(frozen=True)
class KeyFilter:
    """A blocked Bloom filter over 64-bit keys, stored as a DataFrame of at most ``n_words`` rows."""

    words: DataFrame
    n_words: int

    @classmethod
    def of(cls, rows: DataFrame, key: str, count: int) -> "KeyFilter":
        """Build a filter from the ``key`` column, sized for about ``count`` keys."""
        n_words = min(count // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
        word_index, mask = _bloom_word_and_mask(col(key), n_words)
        return cls(
            materialize(
                rows.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
            ),
            n_words,
        )

    def possible(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives."""
        return self._probe(rows, key, "left_semi")

    def impossible(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key is definitely not in the filter, the complement of :meth:`possible`."""
        return self._probe(rows, key, "left_anti")

    def _probe(self, rows: DataFrame, key: str, join_type: str) -> DataFrame:
        word_index, mask = _bloom_word_and_mask(rows[key], self.n_words)
        might_contain = (self.words["word"] == word_index) & (
            self.words["bits"].bitwiseAND(mask) == mask
        )
        return rows.join(broadcast(self.words), might_contain, join_type)


def semi_join_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``ids``."""
    ids, bloom_filter = _materialize_with_bloom_filter(ids.select("doc_id"))
    candidates_df = bloom_filter.possible(drop_null_ids(docs), "doc_id")
    return candidates_df.join(
        ids, candidates_df["doc_id"] == ids["doc_id"], "left_semi"
    )


def anti_join_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is non-null and not in ``ids``."""
    ids, bloom_filter = _materialize_with_bloom_filter(ids.select("doc_id"))
    candidates_df = bloom_filter.possible(drop_null_ids(docs), "doc_id")
    false_positives_df = candidates_df.join(
        ids, candidates_df["doc_id"] == ids["doc_id"], "left_anti"
    )
    return bloom_filter.impossible(drop_null_ids(docs), "doc_id").union(
        false_positives_df
    )


def left_join_findings(docs: DataFrame, findings_df: DataFrame, name: str) -> DataFrame:
    """Left join ``findings_df`` (``doc_id``, value) to ``docs``, appending the value as column ``name`` (null if unmatched)."""
    findings_df, bloom_filter = _materialize_with_bloom_filter(
        findings_df.toDF("doc_id", name)
    )
    candidates_df = bloom_filter.possible(drop_null_ids(docs), "doc_id")
    joined_df = candidates_df.join(
        findings_df, candidates_df["doc_id"] == findings_df["doc_id"], "left"
    ).drop(findings_df["doc_id"])
    typed_null = lit(None).cast(findings_df.schema[name].dataType)
    return (
        bloom_filter.impossible(drop_null_ids(docs), "doc_id")
        .withColumn(name, typed_null)
        .union(joined_df)
    )


def _materialize_with_bloom_filter(
    findings_df: DataFrame,
) -> tuple[DataFrame, KeyFilter]:
    materialized_df, metrics = materialize_with_metrics(findings_df)
    return materialized_df, KeyFilter.of(materialized_df, "doc_id", metrics["rows"])


def _bloom_word_and_mask(key: Column, n_words: int) -> tuple[Column, Column]:
    """Return the index of the filter word that a key hashes to, and the key's bit mask within that word."""
    key_hash = xxhash64(key.cast("long"))
    bit_positions = [
        shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    mask = reduce(
        lambda left, right: left.bitwiseOR(right),
        (_bit_mask(position) for position in bit_positions),
    )
    return shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_words, mask


def _bit_mask(place: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), place)

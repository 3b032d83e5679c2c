"""Per-document word, character and line counts used by the quality operators."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from quotelake.llm.arrays import offsets_to_row_ids, row_sums
from quotelake.llm.corpus import select_texts
from quotelake.llm.words import (
    TextBlock,
    build_byte_class,
    find_repeated_ngrams,
    text_blocks,
)

REPEAT_WINDOW = 5

# The byte class for each character count. UTF-8 continuation bytes are excluded so that each code point counts once.
_CHARACTER_CLASSES = {
    "word_chars": build_byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": build_byte_class(rb"[#*$%&|<>]"),
    "n_upper": build_byte_class(rb"[A-Z]"),
    "n_digits": build_byte_class(rb"[0-9]"),
    "n_stops": build_byte_class(rb"[.!?]"),
}
STATISTICS = (
    "n_words",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
)


def compute_text_statistics(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``doc_id``, ``extra_cols`` and the following counts over each row's full text (all 0 for empty text).

    - ``n_words``: words, split on ASCII whitespace. ``word_chars``: code points in those words.
    - ``n_symbols``, ``n_upper``, ``n_digits``, ``n_stops``: characters in ``#*$%&|<>``, A-Z, 0-9 and ``.!?``.
    - ``n_lines``: lines with at least one word. ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once, including its first occurrence.
    - ``n_echo_words``: words identical to the preceding word.
    """

    def compute_batch_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield pa.record_batch(
                {name: block.rows[name] for name in ("doc_id", *extra_cols)}
                | compute_block_statistics(block)
            )

    texts_df = select_texts(docs, *extra_cols)
    count_fields = [StructField(name, LongType()) for name in STATISTICS]
    return texts_df.mapInArrow(
        compute_batch_statistics,
        StructType([*texts_df.drop("text").schema, *count_fields]),
    )


def compute_block_statistics(block: TextBlock) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for each text in a block. Words, lines and n-grams are compared by 64-bit hashes."""
    words, lines = block.words(), block.lines()
    hashes = block.hashes(words)
    row_ids = offsets_to_row_ids(words.offsets)

    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    is_duplicate_line = find_repeated_ngrams(block.hashes(lines), lines.offsets, 1)

    repeat_starts = np.flatnonzero(
        find_repeated_ngrams(hashes, words.offsets, REPEAT_WINDOW, with_first=True)
    )
    in_repeated_ngram = np.zeros(len(row_ids), bool)
    in_repeated_ngram[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True

    matches_previous_word = np.zeros(len(row_ids), bool)
    matches_previous_word[1:] = (hashes[1:] == hashes[:-1]) & (
        row_ids[1:] == row_ids[:-1]
    )
    return {
        "n_words": words.counts,
        **{
            name: row_sums(block.mask(byte_class), block.offsets)
            for name, byte_class in _CHARACTER_CLASSES.items()
        },
        "n_lines": row_sums(has_word, lines.offsets),
        "n_dup_lines": row_sums(has_word & is_duplicate_line, lines.offsets),
        "n_repeat_words": row_sums(in_repeated_ngram, words.offsets),
        "n_echo_words": row_sums(matches_previous_word, words.offsets),
    }

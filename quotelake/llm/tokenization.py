"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from quotelake.llm.arrays import lengths_to_offsets, ranges
from quotelake.llm.corpus import select_texts
from quotelake.llm.words import (
    Spans,
    TextBlock,
    build_byte_class,
    release_memory,
    text_blocks,
)

WORD_TOKENIZER = "word_bpe_49k.json"

# The word cache and its id pool take about 50 MB per Python worker. The cache is cleared when the pool overflows.
_WORD_SLOTS, _POOLED_IDS = 2**21, 2**23
_WORDS_PER_CALL = 128
_IS_LETTER, _IS_STOP = (
    np.frombuffer(build_byte_class(pattern), bool)
    for pattern in (rb"[A-Za-z]", rb"[.,]")
)


def resolve_tokenizer_path(
    name: str = WORD_TOKENIZER, folder: str | None = None
) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    end_id: int = 0,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each row without special tokens, append ``end_id`` and split the ids into pieces of ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (packed little-endian uint32). Only a document's last piece can be shorter. An empty text yields only the end id,
    and duplicate rows yield duplicate pieces.

    Set ``word_by_word`` for a tokenizer that drops whitespace and never merges across it, or merges a letter with a
    period or comma. Each worker then caches the words it has encoded, which produces the same ids much faster.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")
    # Workers cache broadcast values across tasks, so an encoder stored in this dict is reused too.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = broadcast.value
        if "encoder" not in state:
            state["encoder"] = (_CachedWordEncoder if word_by_word else _TextEncoder)(
                state["definition"]
            )
        for block in text_blocks(batches):
            ids, offsets = state["encoder"].encode(block)
            terminated_ids = np.insert(ids.astype("<u4"), offsets[1:], end_id)
            yield _split_into_pieces(
                block.rows["doc_id"], terminated_ids, np.diff(offsets) + 1, max_tokens
            )

    return select_texts(docs).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


class _TextEncoder:
    """Encodes each text with a single tokenizer call."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        release_memory()

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of each text as a ragged array (values, offsets)."""
        ids = [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )
            for text in block.texts()
        ]
        return np.concatenate(ids), lengths_to_offsets(
            np.array([len(row) for row in ids])
        )


class _CachedWordEncoder(_TextEncoder):
    """Encodes word by word, calling the tokenizer only on cache misses.

    The cache is direct-mapped: a word's hash selects one slot, which stores the hash of the last word written to it
    and the location of that word's token ids in a shared pool.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._slots = np.zeros(
            _WORD_SLOTS,
            [("hash", np.uint64), ("start", np.int32), ("length", np.int32)],
        )
        self._pool = np.empty(_POOLED_IDS, self._id_type)
        self._n_pooled = 0

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        words = _pre_tokenize(block)
        hashes = block.hashes(words)
        slots = (hashes % len(self._slots)).view(np.int64)
        entries = self._slots.take(slots)
        misses = np.flatnonzero(entries["hash"] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        spans = zip(
            words.starts[unique_misses].tolist(),
            words.ends[unique_misses].tolist(),
            strict=True,
        )
        ids, lengths = self._tokenize(
            [block.data[start:end].decode(errors="replace") for start, end in spans]
        )

        pool_start = self._n_pooled
        pool_end = self._n_pooled + len(ids)
        pool = (
            self._pool
            if pool_end <= len(self._pool)
            else np.pad(self._pool, (0, pool_end - len(self._pool)))
        )
        pool[pool_start:pool_end] = ids
        new_entries = np.rec.fromarrays(
            (
                hashes[unique_misses],
                pool_start + lengths_to_offsets(lengths)[:-1],
                lengths,
            ),
            self._slots.dtype,
        )
        entries[misses] = new_entries[inverse]
        if pool is self._pool:
            self._slots[slots[unique_misses]], self._n_pooled = new_entries, pool_end
        else:
            self._slots[:], self._n_pooled = 0, 0
        return (
            pool[ranges(entries["start"], entries["length"])],
            lengths_to_offsets(entries["length"])[words.offsets],
        )

    def _tokenize(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``words`` and the token count of each word."""
        ids, lengths = [], []
        for start in range(0, max(len(words), 1), _WORDS_PER_CALL):
            chunk = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(chunk))
            )
        return np.concatenate(ids), np.concatenate(lengths)


def _pre_tokenize(block: TextBlock) -> Spans:
    """Split into words, separating a trailing period or comma after a letter. This leaves far fewer distinct words."""
    words = block.words()
    data = np.frombuffer(block.data, np.uint8)
    split = np.flatnonzero(
        _IS_STOP[data[words.ends - 1]] & _IS_LETTER[data[words.ends - 2]]
    )
    starts = np.insert(words.starts, split + 1, words.ends[split] - 1)
    return Spans(
        starts,
        np.insert(words.ends, split, words.ends[split] - 1),
        np.searchsorted(starts, block.offsets),
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_tokens)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = ranges(0, piece_counts)
    lengths = np.minimum(doc_lengths[doc_index] - piece_index * max_tokens, max_tokens)
    buffers = [None, pa.py_buffer(4 * lengths_to_offsets(lengths)), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": piece_index * max_tokens,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
                pa.binary()
            ),
        }
    )

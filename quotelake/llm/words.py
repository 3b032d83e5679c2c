"""Vectorized word splitting and hashing over the UTF-8 bytes of batches of texts."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from quotelake.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    offsets_to_row_ids,
    ranges,
    row_sums,
)

BLOCK_BYTES = 2**20

# Mask n selects the first n bytes of a little-endian 64-bit value.
PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching the regex ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NON_SPACE = build_byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_class(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges within a block. ``offsets`` delimits the spans of each text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)


@dataclass(frozen=True)
class TextBlock:
    """A batch of ``rows`` with their full texts concatenated into one buffer, each terminated by a newline."""

    rows: pa.RecordBatch
    data: bytes
    offsets: np.ndarray

    def texts(self) -> list[str]:
        """Decode the texts to strings, replacing invalid UTF-8 with U+FFFD."""
        return [
            self.data[start : end - 1].decode(errors="replace")
            for start, end in pairwise(self.offsets.tolist())
        ]

    def lower(self) -> "TextBlock":
        """Return a copy with ASCII letters lowercased. Non-ASCII letters are unchanged."""
        return replace(self, data=self.data.lower())

    def mask(self, byte_class: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``byte_class`` (see :func:`build_byte_class`)."""
        return np.frombuffer(self.data.translate(byte_class), bool)

    def words(self, byte_class: bytes = NON_SPACE) -> Spans:
        """Return the maximal runs of bytes in ``byte_class``, a :func:`build_byte_class` table excluding newline."""
        boundaries = np.flatnonzero(np.diff(self.mask(byte_class), prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def lines(self) -> Spans:
        """Return the span of each line, excluding its newline. Every text has at least one line."""
        ends = np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord("\n"))
        starts = np.concatenate(([0], ends[:-1] + 1))
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash over all the bytes of each span, reading them in 8-byte chunks."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = spans.ends - spans.starts
        hashes = (
            mix64(uint64_view[spans.starts] & PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_spans = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_spans] - 1) // 8
        chunk_offsets = 8 * ranges(1, n_extra_chunks)
        chunks = uint64_view[
            np.repeat(spans.starts[long_spans], n_extra_chunks) + chunk_offsets
        ]
        chunks &= PREFIX_BYTE_MASKS[
            np.minimum(
                np.repeat(lengths[long_spans], n_extra_chunks) - chunk_offsets, 8
            )
        ]
        hashes[long_spans] += row_sums(
            mix64(chunks ^ mix64(chunk_offsets.view(np.uint64))),
            lengths_to_offsets(n_extra_chunks),
        )
        return mix64(hashes)


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[TextBlock]:
    """Split batches with a non-null ``text`` column into blocks of at most ``block_bytes`` plus one text."""
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        block_starts = np.flatnonzero(np.diff(offsets[:-1] // block_bytes, prepend=-1))
        for start, end in pairwise([*block_starts.tolist(), batch.num_rows]):
            data = b"\n".join([*texts[start:end].to_pylist(), b""])
            yield TextBlock(
                batch[start:end], data, offsets[start : end + 1] - offsets[start]
            )
    release_memory()


def reuse_memory() -> None:
    """Make large temporary arrays reuse heap memory instead of faulting in new pages, until :func:`release_memory`.

    glibc malloc serves each large allocation with a new mmap, unless freeing an even larger block (under 32 MB) has
    raised its mmap threshold.
    """
    np.empty(31 * 2**20, np.uint8)


def release_memory() -> None:
    """Return unused memory to the OS. Workers are reused and would otherwise stay at their peak memory usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def compute_ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the window of ``ngram_size`` hashes starting at each position, zero-padding past the end."""
    ngram_hashes = hashes.copy()
    for shift in range(1, ngram_size):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes[:-shift] += hashes[shift:]
    return mix64(ngram_hashes)


def find_repeated_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, ngram_size: int, with_first: bool = False
) -> np.ndarray:
    """Return a mask of the positions whose n-gram fits within its row and duplicates an earlier one in that row.

    ``with_first`` also marks the first occurrence of each repeated n-gram.
    """
    row_ids = offsets_to_row_ids(offsets)
    valid_starts = np.flatnonzero(
        np.arange(len(row_ids)) + ngram_size <= offsets[1:][row_ids]
    )
    keys = pd.Index(
        (
            compute_ngram_hashes(hashes, ngram_size)
            + row_ids.view(np.uint64) * GOLDEN_GAMMA
        )[valid_starts]
    )
    is_repeated = np.zeros(len(row_ids), bool)
    is_repeated[valid_starts] = keys.duplicated(keep=False if with_first else "first")
    return is_repeated

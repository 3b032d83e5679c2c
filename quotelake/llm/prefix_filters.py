"""Exact similarity search within one tile of the Jaccard join, using prefix filters under several shingle orderings.

If two sets have a Jaccard similarity of at least ``t``, their first ``size - ceil(t * size) + 1`` shingles overlap
under *any* global ordering. Each ordering is therefore a lossless filter, and a pair is verified only if it passes all
of them. Every ordering starts with the shingles unique to one document, which cannot match and are not stored. The
remaining shingles are sorted by ascending frequency in the first ordering and by independent hashes in the others.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from quotelake.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    offsets_to_row_ids,
    ranges,
    row_sums,
    sort_rows,
    take_rows,
)


class Link(NamedTuple):
    """A verified pair of rows and their ``similarity``. Merges the second row's ``label`` into the smaller ``root``."""

    row: int
    other: int
    similarity: float
    label: int
    root: int


class PrefixIndex:
    """An inverted index over the prefixes of sets sorted by one global ordering."""

    def __init__(
        self,
        sorted_shingles: np.ndarray,
        offsets: np.ndarray,
        prefix_lengths: np.ndarray,
    ) -> None:
        self._prefixes = sorted_shingles[ranges(offsets[:-1], prefix_lengths)]
        self._offsets = lengths_to_offsets(prefix_lengths)
        sort_order = np.argsort(self._prefixes)
        self._shingles, self._holders = (
            self._prefixes[sort_order],
            offsets_to_row_ids(self._offsets)[sort_order],
        )

    def meeting(self, row: int) -> np.ndarray:
        """Return the rows whose prefix overlaps the prefix of ``row``, once per shared shingle."""
        prefix = self._prefixes[self._offsets[row] : self._offsets[row + 1]]
        starts = self._shingles.searchsorted(prefix)
        return self._holders[
            ranges(starts, self._shingles.searchsorted(prefix, "right") - starts)
        ]

    def keep(self, row_mask: np.ndarray) -> None:
        """Remove the postings of rows not selected by ``row_mask``."""
        posting_mask = row_mask[self._holders]
        self._shingles, self._holders = (
            self._shingles[posting_mask],
            self._holders[posting_mask],
        )


class OverlapCounter:
    """Computes exact set intersection sizes.

    Each set is delta-encoded against the *core*: the shingles present in more than half of the sets. For near
    duplicates, this leaves only a few differences to compare instead of the full sets.
    """

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray) -> None:
        row_ids = offsets_to_row_ids(offsets)
        n_rows = len(offsets) - 1
        _, codes, frequencies = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_core = 2 * frequencies > n_rows
        core_codes = np.flatnonzero(is_core)
        in_core = is_core[codes]
        is_missing = np.ones((n_rows, len(core_codes)), bool)
        is_missing[row_ids[in_core], np.cumsum(is_core)[codes[in_core]] - 1] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        is_extra = ~in_core & (frequencies[codes] > 1)
        diff_rows = np.concatenate((missing_rows, row_ids[is_extra]))
        self._differences = np.concatenate((core_codes[missing_cols], codes[is_extra]))[
            np.argsort(diff_rows, kind="stable")
        ]
        self._offsets = lengths_to_offsets(np.bincount(diff_rows, minlength=n_rows))
        self._core_size = len(core_codes)
        self._n_lacked = is_missing.sum(axis=1)
        self._marked = np.zeros(len(frequencies), bool)

    def between(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the number of shingles that ``row`` shares with each of ``other_rows``."""
        row_diffs = self._differences[self._offsets[row] : self._offsets[row + 1]]
        positions, offsets = take_rows(self._offsets, other_rows)
        self._marked[row_diffs] = True
        n_common_diffs = row_sums(self._marked[self._differences[positions]], offsets)
        self._marked[row_diffs] = False
        return (
            self._core_size
            - self._n_lacked[row]
            - self._n_lacked[other_rows]
            + n_common_diffs
        )


class Tile:
    """A search index over sets, given their full ``sizes`` and their non-unique ``shared_shingles``, rarest first."""

    def __init__(
        self,
        shared_shingles: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        threshold: Fraction,
        orders: int,
    ) -> None:
        self._sizes = sizes
        self._n_shared = np.diff(offsets)
        self._threshold = threshold
        min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
        prefix_lengths = np.maximum(self._n_shared - min_overlaps + 1, 0)
        seeds = np.arange(1, orders, dtype=np.uint64) * GOLDEN_GAMMA
        hash_orderings = (
            sort_rows(mix64(shared_shingles.view(np.uint64) ^ seed), offsets)
            for seed in seeds
        )
        self._indexes = [
            PrefixIndex(ordering, offsets, prefix_lengths)
            for ordering in (shared_shingles, *hash_orderings)
        ]
        self._overlaps = OverlapCounter(shared_shingles, offsets)

    def candidates(self, row: int, row_mask: np.ndarray) -> np.ndarray:
        """Return the rows in ``row_mask`` that pass every prefix filter and the size filter against ``row``."""
        for index in self._indexes:
            hits = index.meeting(row)
            hits = hits[row_mask[hits]]
            if not len(hits):
                return hits
            row_mask = np.zeros_like(row_mask)
            row_mask[hits] = True
        rows = np.flatnonzero(row_mask)
        return rows[
            self._suffices(
                np.minimum(self._n_shared[rows], self._n_shared[row]), row, rows
            )
        ]

    def verified(
        self, row: int, candidate_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``candidate_rows`` whose similarity to ``row`` meets the threshold, and their similarities."""
        overlaps = self._overlaps.between(row, candidate_rows)
        is_match = self._suffices(overlaps, row, candidate_rows)
        return (
            candidate_rows[is_match],
            (overlaps / (self._sizes[row] + self._sizes[candidate_rows] - overlaps))[
                is_match
            ],
        )

    def spanning_links(self, labels: np.ndarray) -> Iterator[Link]:
        """Yield a spanning forest with one link per label connected to a smaller one.

        Rows with the same label are treated as already connected. A traversal starts from each label in ascending order
        and probes only unvisited rows, so a near-duplicate cluster takes about one verification per row, not per pair.
        """
        unvisited = np.ones(len(labels), bool)
        n_unvisited = n_indexed = len(labels)

        def mark_visited(new_labels: np.ndarray) -> list[int]:
            nonlocal n_unvisited, n_indexed
            rows = np.flatnonzero(np.isin(labels, new_labels))
            unvisited[rows] = False
            n_unvisited -= len(rows)
            if 0 < 2 * n_unvisited < n_indexed:
                n_indexed = n_unvisited
                for index in self._indexes:
                    index.keep(unvisited)
            return rows.tolist()

        for root_row in np.argsort(labels).tolist():
            frontier = mark_visited(labels[root_row]) if unvisited[root_row] else []
            while frontier and n_unvisited:
                row = frontier.pop()
                if len(candidate_rows := self.candidates(row, unvisited)):
                    matched_rows, similarities = self.verified(row, candidate_rows)
                    matched_labels, match_indices = np.unique(
                        labels[matched_rows], return_index=True
                    )
                    frontier += mark_visited(matched_labels)
                    for label, match_index in zip(
                        matched_labels, match_indices, strict=True
                    ):
                        yield Link(
                            row,
                            matched_rows[match_index],
                            similarities[match_index],
                            label,
                            labels[root_row],
                        )

    def partner_weights(self, sides: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For each row, sum the ``weights`` of its matching rows that have a different value in ``sides``."""
        totals = np.zeros(len(sides), np.int64)
        for row in np.flatnonzero(sides < sides.max()).tolist():
            if len(candidate_rows := self.candidates(row, sides > sides[row])):
                matched_rows, _ = self.verified(row, candidate_rows)
                totals[row] += weights[matched_rows].sum()
                totals[matched_rows] += weights[row]
        return totals

    def _suffices(
        self, overlaps: np.ndarray, row: int, other_rows: np.ndarray
    ) -> np.ndarray:
        union_sizes = self._sizes[row] + self._sizes[other_rows] - overlaps
        return (
            overlaps * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        )

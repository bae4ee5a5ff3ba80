"""Split a block of text into segments, so duplicate windows can be matched at any position.

A *window* is a substring of the minimum duplicate length. Its *anchor* is the minimum hash of its
fixed-width substrings, a minimizer (Roberts et al. 2004). Equal windows have equal anchors.
Consecutive windows anchored on the same substring form a *segment*.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from chartwatch.llm.arrays import byte_view, counts_to_offsets, find_runs
from chartwatch.llm.words import GOLDEN_RATIO_64, sliding_int64_view, mix64

SEGMENT_DTYPE = np.dtype(
    [("start", "<i4"), ("stop", "<i4"), ("anchor", "<u8"), ("content", "<u8")]
)

_CHUNK_SIZE = 1 << 16


@dataclass(frozen=True)
class Text:
    """A block's documents, sorted by ID and concatenated into one byte array with ``offsets``."""

    ids: pa.ChunkedArray
    data: np.ndarray
    offsets: np.ndarray
    window: int

    @classmethod
    def of(cls, docs: pa.Table, window: int) -> "Text":
        sorted_docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return cls(sorted_docs["doc_id"], *byte_view(sorted_docs["text"]), window)

    def window_starts(self) -> np.ndarray:
        """Return a mask of the start positions whose full window fits within one document."""
        starts = self.offsets[:-1]
        return self.marks(
            starts, np.maximum(self.offsets[1:] - self.window + 1, starts)
        )

    def marks(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Convert sorted, non-overlapping ranges to a boolean mask over the data."""
        boundaries = np.column_stack([starts, stops]).ravel()
        lengths = np.diff(boundaries, prepend=0, append=len(self.data))
        return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the document containing each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def cover(self, is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the selected windows into maximal ranges per document; return starts and ends."""
        starts, stops = find_runs(is_start)
        ends = stops + self.window - 1
        doc_idx = self.owners(starts)
        merge_idx = np.flatnonzero(
            (starts[1:] <= ends[:-1]) & (doc_idx[1:] == doc_idx[:-1])
        )
        return np.delete(starts, merge_idx + 1), np.delete(ends, merge_idx)

    def segments(self, is_start: np.ndarray, width: int) -> np.ndarray:
        """Group the selected windows into `SEGMENT_DTYPE` records, using ``width``-byte anchors.

        A segment's windows start in the range ``[start, stop)``. ``content`` hashes its bytes.
        """
        starts, ends = self.cover(is_start)
        ranges = [slice(0), *map(slice, starts, ends)]
        offsets = counts_to_offsets(ends - starts)
        covered, is_start = (
            np.concatenate([a[r] for r in ranges]) for a in (self.data, is_start)
        )
        segment_chunks = [np.empty(0, SEGMENT_DTYPE)]
        for base in range(0, len(covered) - self.window + 1, _CHUNK_SIZE):
            chunk = covered[base : base + _CHUNK_SIZE + self.window - 1]
            start_mask = is_start[base : base + len(chunk) - self.window + 1]
            segment_chunks.append(self._cut(chunk, start_mask, width, base))
        segments = np.concatenate(segment_chunks)
        shifts = (starts - offsets[:-1])[
            np.searchsorted(offsets, segments["start"], "right") - 1
        ]
        segments["start"] += shifts
        segments["stop"] += shifts
        return segments

    def _cut(
        self, chunk: np.ndarray, start_mask: np.ndarray, width: int, base: int
    ) -> np.ndarray:
        hashes = (
            _rolling_reduce(
                sliding_int64_view(chunk)[: len(chunk) - 7] * GOLDEN_RATIO_64,
                8,
                width,
                _combine_hashes,
            )
            * GOLDEN_RATIO_64
        )
        anchors = _rolling_reduce(hashes, 1, self.window - width + 1, np.minimum)
        same_anchor = (anchors[:-1] == anchors[1:]) & (
            anchors[:-1] != hashes[: len(anchors) - 1]
        )
        same_segment = same_anchor & start_mask[:-1] & start_mask[1:]
        starts = np.flatnonzero(start_mask & ~np.append(False, same_segment))
        last_starts = np.flatnonzero(start_mask & ~np.append(same_segment, False))
        content_hashes = hashes[starts]
        for offset in range(width, 2 * self.window - width, width):
            positions = np.minimum(starts + offset, last_starts + self.window - width)
            content_hashes = _combine_hashes(content_hashes, hashes[positions])
        segments = np.empty(len(starts), SEGMENT_DTYPE)
        segments["start"], segments["stop"] = base + starts, base + last_starts + 1
        segments["anchor"], segments["content"] = mix64(anchors[starts]), mix64(
            content_hashes
        )
        return segments


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ left >> 29) * GOLDEN_RATIO_64 + right


def _rolling_reduce(
    values: np.ndarray, span: int, width: int, combine: Callable
) -> np.ndarray:
    """Extend rolling aggregates from ``span`` to ``width`` positions by repeated doubling."""
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values

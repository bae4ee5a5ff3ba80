"""Helpers for the ragged NumPy and Arrow arrays that tasks work on."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Text is worked on in pieces of about this size, whose temporary arrays stay in the cache.
CHUNK_BYTES = 1 << 20


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of several runs starts when they are laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_run_lengths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of runs of these lengths, the run it is in and its place within it."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - counts_to_offsets(counts)[owners]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of whole numbers between each offset and the next. Empty runs give 0."""
    return np.diff(counts_to_offsets(values)[offsets])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Marks each value that differs from the one before it, and the first."""
    marks = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=marks[1:])
    return marks


def find_runs(marks: np.ndarray) -> np.ndarray:
    """The starts and the stops of the runs of marked positions."""
    return np.flatnonzero(np.diff(marks, prepend=False, append=False)).reshape(-1, 2).T


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in rising order. For hashes, sorting is much faster than `np.unique`."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def find(ordered: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The indices of the wanted values that a sorted array holds, and their places in it."""
    places = np.searchsorted(ordered, wanted)
    inside = np.flatnonzero(places < len(ordered))
    found = inside[ordered[places[inside]] == wanted[inside]]
    return found, places[found]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """The values between each offset and the next, as one list each."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def byte_view(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets of the texts. Null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(
    texts: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Cut a column into slices of about ``size`` bytes. No text is cut."""
    starts = byte_view(texts)[1][:-1]
    cuts = [*np.flatnonzero(run_start_mask(starts // size)).tolist(), len(texts)]
    return (slice(first, last) for first, last in pairwise(cuts))

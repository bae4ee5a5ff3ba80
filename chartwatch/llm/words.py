"""Vectorized tokenization of texts into 64-bit hashes of words and word shingles.

Words are delimited by space, tab, line feed, vertical tab, form feed and carriage return.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from chartwatch.llm.arrays import byte_view, counts_to_offsets, expand_run_lengths

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NEWLINE = ord("\n")

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, as byte ranges of ``data``. Each text is newline-terminated."""

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Split texts into words. Null texts are treated as empty."""
        text_bytes, bounds = byte_view(texts)
        data = np.insert(text_bytes, bounds[1:], NEWLINE)
        byte_offsets = bounds + np.arange(len(bounds))
        is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        starts, ends = (
            np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T.copy()
        )
        return cls(
            data, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self, fold_case: bool = True) -> np.ndarray:
        """Hash each word. Case folding applies to ASCII letters only."""
        data = self.data
        if fold_case:
            data = data | ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(0x20)
        return hash_spans(data, self.starts, self.ends)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return case-folded hashes of all ``width``-word shingles, and per-text offsets into them.

        A text with fewer than ``width`` words has one shingle, or none if it has no words. A hash's
        top byte decreases with shingle length, so longer, and thus rarer, shingles sort first.
        """
        counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        text_idx, positions = expand_run_lengths(counts)
        word_idx = self.offsets[text_idx] + positions
        padded_idx = word_idx + text_idx * (width - 1)
        padded = np.insert(self.hashes(), np.repeat(self.offsets[1:], width - 1), 0)
        cum_bytes = counts_to_offsets(self.ends - self.starts)
        lengths = (
            cum_bytes[np.minimum(word_idx + width, self.offsets[1:][text_idx])]
            - cum_bytes[word_idx]
        )
        sort_prefix = (255 - np.minimum(lengths, 255)).astype(np.uint64)
        return sort_prefix << 56 | hash_ngrams(padded, width)[
            padded_idx
        ] >> 8, counts_to_offsets(counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of ``width`` hashes into one n-gram hash."""
    n_ngrams = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_ngrams].copy()
    for offset in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + n_ngrams]
    return mix64(combined)


def sliding_int64_view(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return the eight bytes at each offset as a 64-bit integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range of ``data``. Ranges may be of any length."""
    int64_view = sliding_int64_view(data)
    lengths = ends - starts
    hashes = mix64(
        int64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    span_idx, chunk_idx = expand_run_lengths((lengths[long_spans] - 1) // 8)
    span_idx = long_spans[span_idx]
    offsets = 8 * (chunk_idx + 1)
    chunks = (
        int64_view[starts[span_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    np.add.at(
        hashes, span_idx, mix64(chunks + offsets.astype(np.uint64) * GOLDEN_RATIO_64)
    )
    return mix64(hashes)

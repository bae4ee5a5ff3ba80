"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge by interleave refinement.

The merge follows Holt and McMillan (2014), with the longest common prefix (LCP) computation and
the skipping of resolved rows from Egidi and Manzini (2017). It needs only the BWTs as input.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from chartwatch.llm.arrays import run_start_mask, counts_to_offsets
from chartwatch.llm.words import sliding_int64_view

# String terminator that never counts as a match. This byte does not occur in UTF-8.
END_MARKER = 0xFF

# Each merge round refines the sort order by this many bytes, packed into one 32-bit symbol.
_STRIDE, _NO_SYMBOL = 4, 0xFFFFFFFF


def transform(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT of the strings delimited by ``offsets``, and their order within it."""
    text = np.insert(data, offsets[1:], END_MARKER)
    suffix_array = _build_suffix_array(text)
    return text[suffix_array - 1], _invert_permutation(
        np.argsort(suffix_array[len(data) :])
    )


@dataclass(frozen=True)
class Shards:
    """Concatenated BWT shards. Each row represents one suffix of one string.

    ``first`` is the suffix's first byte and ``before`` is the byte preceding it. ``longer`` (the LF
    mapping) and ``shorter`` (its inverse) give the rows starting one byte earlier and later.
    """

    before: np.ndarray
    first: np.ndarray
    longer: np.ndarray
    shorter: np.ndarray

    @classmethod
    def of(cls, bwts: Sequence[np.ndarray]) -> "Shards":
        offsets = counts_to_offsets([len(bwt) for bwt in bwts])
        sort_orders = [
            offset + bwt.argsort(kind="stable") for offset, bwt in zip(offsets, bwts)
        ]
        last_column = np.concatenate(bwts)
        inverse_lf = np.concatenate(sort_orders)
        return cls(
            last_column,
            last_column[inverse_lf],
            _invert_permutation(inverse_lf),
            inverse_lf,
        )

    def merge(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the interleave that sorts rows by their first ``depth`` bytes, and the LCP array.

        ``before[interleave]`` is the merged BWT. ``lcp[i]`` is the length in bytes, capped at
        ``depth``, of the prefix that the suffix at position i shares with its predecessor.

        Given rows sorted by h symbols, a stable sort on the preceding symbol sorts them by h + 1.
        Each round applies this step. When two adjacent rows first differ, their LCP is h symbols
        plus the matching bytes of the next. A row that differs from both neighbours is resolved
        and skipped in later rounds.
        """
        symbols, inverse_lf = self._symbols()
        lf = _invert_permutation(inverse_lf)
        # Once a row's LF target is resolved, its entry is set to _NO_SYMBOL so that it is dropped.
        preceding = symbols.take(lf)
        last_symbols, rows = _stable_sort_with_indices(symbols)
        is_boundary = run_start_mask(last_symbols) | (last_symbols & 0xFF == END_MARKER)
        positions = np.arange(len(rows))
        was_boundary = np.zeros(len(rows), bool)
        interleave = np.empty_like(rows)
        lcp = np.full(len(rows), depth, np.int32)
        for prefix_len in range(0, depth, _STRIDE):
            new_boundaries = np.flatnonzero(is_boundary & ~was_boundary)
            neighbours = last_symbols.take(new_boundaries - 1), last_symbols.take(
                new_boundaries
            )
            lcp[positions.take(new_boundaries)] = prefix_len + _common_prefix_bytes(
                *neighbours
            )
            is_resolved = is_boundary & np.append(is_boundary[1:], True)
            resolved_rows, tied = rows.compress(is_resolved), np.flatnonzero(
                ~is_resolved
            )
            interleave[positions.compress(is_resolved)] = resolved_rows
            preceding[inverse_lf.take(resolved_rows)] = _NO_SYMBOL
            positions = positions.take(tied)
            was_boundary = is_boundary.take(tied)

            leading, order = (
                arr[: len(tied)]
                for arr in _stable_sort_with_indices(preceding.take(rows))
            )
            rows, last_symbols = lf.take(rows.take(order)), last_symbols.take(order)
            is_boundary = run_start_mask(leading) | run_start_mask(
                is_boundary.cumsum(dtype=np.int32).take(order)
            )
            if not len(tied):
                break
        interleave[positions], lcp[0] = rows, 0
        return interleave, np.minimum(lcp, depth)

    def locate(self, string_ends: np.ndarray) -> np.ndarray:
        """Return each row's suffix start offset, given the string end offsets in shard order."""
        starts = np.empty(len(self.before), np.int32)
        rows = np.flatnonzero(self.first == END_MARKER)
        positions = string_ends
        while len(rows):
            starts[rows] = positions
            has_previous = self.before[rows] != END_MARKER
            rows = self.longer[rows[has_previous]]
            positions = positions[has_previous] - 1
        return starts

    def _symbols(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's first symbol, `END_MARKER`-padded, and the row after that symbol."""
        symbols = self.first.astype(np.uint32)
        inverse_lf = self.shorter
        for bits in (8, 16):
            following = np.where(
                symbols & 0xFF == END_MARKER, (1 << bits) - 1, symbols.take(inverse_lf)
            )
            symbols = symbols << bits | following
            inverse_lf = inverse_lf.take(inverse_lf)
        return symbols, inverse_lf


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def _stable_sort_with_indices(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stably sorted symbols and their original indices."""
    keys = symbols.astype(np.uint64) << 32 | np.arange(len(symbols), dtype=np.uint64)
    keys.sort()
    return (keys >> 32).astype(np.uint32), keys.view(np.int64) & 0xFFFFFFFF


def _common_prefix_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the leading bytes two symbols share, assuming they differ or contain `END_MARKER`."""
    mismatch = (left.view(np.uint8) != right.view(np.uint8)) | (
        left.view(np.uint8) == END_MARKER
    )
    return sum(mismatch.view(np.uint32) < 1 << bits for bits in (8, 16, 24))


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only ties (Larsson and Sadakane 2007)."""
    positions = np.arange(len(text))
    suffix_array = positions.copy()
    ranks = np.zeros(len(text) + 1, np.int64)
    tied = positions
    keys = sliding_int64_view(text, ">u8").astype(np.uint64)
    prefix_len = 8
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        is_boundary = run_start_mask(keys[order])
        suffix_array[positions] = tied
        ranks[tied] = np.maximum.accumulate(positions * is_boundary) + 1
        still_tied = np.flatnonzero(~(is_boundary & np.append(is_boundary[1:], True)))
        positions = positions[still_tied]
        tied = tied[still_tied]
        keys = ranks[tied] << 32 | ranks[np.minimum(tied + prefix_len, len(text))]
        prefix_len *= 2
    return suffix_array

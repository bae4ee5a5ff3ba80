"""Set similarity self-join using an R-tree of count vectors (Zhang et al. 2020).

Tokens are hashed into groups, and each set is represented by its vector of counts per group. The
overlap of two sets is at most the sum of their element-wise minima. The upper corner of a node's
bounding box gives this bound for all of its vectors at once, so whole subtrees can be pruned and
only the remaining candidate pairs are verified token by token.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from chartwatch.llm.arrays import find

_FAN_OUT = 16
_MOST_GROUPS = 4096


@dataclass(frozen=True)
class _Level:
    """One tree level: each node's bounding-box upper corner and its min and max set sizes."""

    corners: np.ndarray
    least_sizes: np.ndarray
    most_sizes: np.ndarray

    def parents(self) -> "_Level":
        child_offsets = np.arange(0, len(self.corners), _FAN_OUT)
        return _Level(
            np.maximum.reduceat(self.corners, child_offsets),
            np.minimum.reduceat(self.least_sizes, child_offsets),
            np.maximum.reduceat(self.most_sizes, child_offsets),
        )


class CountVectorTree:
    """A packed R-tree over sorted, non-empty sets of hashes, with about one group per token."""

    def __init__(self, sets: Sequence[np.ndarray]):
        sizes = np.array([len(tokens) for tokens in sets])
        n_groups = min(1 << int(sizes.mean()).bit_length(), _MOST_GROUPS)
        vectors = np.empty((len(sets), n_groups), np.min_scalar_type(sizes.max()))
        for vector, tokens in zip(vectors, sets):
            vector[:] = np.bincount(
                (tokens % n_groups).astype(np.intp), minlength=n_groups
            )
        vectors = vectors.astype(np.min_scalar_type(vectors.max()))
        self._members = _packing_order(vectors, sizes, np.arange(len(sets)))
        self._sets = [sets[index] for index in self._members]
        self._levels = [
            _Level(vectors[self._members], sizes[self._members], sizes[self._members])
        ]
        while len(self._levels[-1].corners) > _FAN_OUT:
            self._levels.append(self._levels[-1].parents())

    def links(
        self, min_percent: int, spanning: bool
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each pair of similar sets once, as two indices and their Jaccard similarity.

        With ``spanning``, pairs already in the same connected component are skipped. The resulting
        components are unchanged, and n near-duplicates need only n comparisons.
        """
        classes = np.arange(len(self._sets))
        for entry, tokens in enumerate(self._sets):
            for candidate in self._candidates(entry, classes, min_percent):
                if classes[candidate] == classes[entry]:
                    continue
                sizes = len(tokens), len(self._sets[candidate])
                n_shared = len(find(tokens, self._sets[candidate])[0])
                if _meets_jaccard_threshold(n_shared, *sizes, min_percent):
                    yield *self._members[[entry, candidate]], n_shared / (
                        sum(sizes) - n_shared
                    )
                    if spanning:
                        classes[classes == classes[candidate]] = classes[entry]

    def _candidates(
        self, entry: int, classes: np.ndarray, min_percent: int
    ) -> np.ndarray:
        """Return the later entries in other components that the overlap bound does not prune."""
        vector = self._levels[0].corners[entry]
        size = len(self._sets[entry])
        nodes = np.zeros(1, np.intp)
        for height, level in reversed(list(enumerate(self._levels))):
            nodes = (nodes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
            nodes = nodes[
                (nodes >= entry // _FAN_OUT**height) & (nodes < len(level.corners))
            ]
            if height == 0:
                nodes = nodes[classes[nodes] != classes[entry]]
            max_overlaps = np.minimum(level.corners[nodes], vector).sum(
                axis=1, dtype=np.uint32
            )
            max_overlaps = np.minimum(max_overlaps, level.most_sizes[nodes])
            sizes = np.maximum(level.least_sizes[nodes], max_overlaps)
            nodes = nodes[
                _meets_jaccard_threshold(max_overlaps, size, sizes, min_percent)
            ]
        return nodes


def _meets_jaccard_threshold(n_shared, size, other_size, min_percent: int):
    return 100 * n_shared >= min_percent * (size + other_size - n_shared)


def _packing_order(
    vectors: np.ndarray, sizes: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Order vectors into full nodes by splitting top-down on the widest axis, set size included."""
    if len(indices) <= _FAN_OUT:
        return indices
    spreads = np.ptp(vectors[indices], axis=0)
    sort_key = (
        sizes
        if np.ptp(sizes[indices]) > spreads.max()
        else vectors[:, spreads.argmax()]
    )
    indices = indices[np.argsort(sort_key[indices], kind="stable")]
    split_idx = 1 << (len(indices) - 1).bit_length() - 1
    partitions = np.split(indices, [split_idx])
    return np.concatenate(
        [_packing_order(vectors, sizes, partition) for partition in partitions]
    )

"""Numerical routines for a hashed maximum-entropy language model (Mikolov et al. 2011).

The model uses a class-based hierarchical softmax (Goodman 2001): it predicts a token's class, then
its subclass, then its leaf, each with a small softmax. Frequent words have dedicated leaves. Rarer
words are hashed to shared leaves, whose probability they split in proportion to their counts. Each
n-gram and skip-gram context feature is hashed with the current tree node to one row of weights.
These rows adjust the unigram odds, so a model with zero weights is the unigram model.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from chartwatch.llm.arrays import counts_to_offsets, pieces
from chartwatch.llm.words import GOLDEN_RATIO_64, Words, mix64

END_TOKEN = 0
FAN_OUT, N_LEVELS = 16, 3
N_LEAVES = FAN_OUT**N_LEVELS
N_DEDICATED_LEAVES = N_SHARED_LEAVES = N_LEAVES // 2

# Lookback distances of each feature's context words: bigram, trigram and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))
_CONTEXT_LENGTH = max(map(max, FEATURES))

# Each mini-batch is strided evenly across a chunk of tokens that fits in the CPU cache.
_BATCH_TOKENS, _STRETCH_TOKENS = 1024, 1 << 16
_ROW_DTYPE = np.dtype((np.void, 4 * FAN_OUT))


@dataclass(frozen=True)
class Tokens:
    """Word hashes and text offsets for a batch of texts. Each text ends with `END_TOKEN`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Tokens":
        hashes = [np.empty(0, np.uint64)]
        counts = [np.empty(0, np.int64)]
        for chunk in pieces(texts):
            words = Words.of(texts[chunk])
            hashes.append(np.insert(words.hashes(), words.offsets[1:], END_TOKEN))
            counts.append(words.counts + 1)
        return cls(np.concatenate(hashes), counts_to_offsets(np.concatenate(counts)))

    def features(self, chunk: slice) -> np.ndarray:
        """Return feature hashes for a chunk of tokens. Contexts never cross text boundaries."""
        positions = np.arange(*chunk.indices(len(self.hashes)))
        context, in_text = {}, True
        for distance in range(1, _CONTEXT_LENGTH + 1):
            context[distance] = (
                self.hashes.take(positions - distance, mode="wrap") * in_text
            )
            in_text = context[distance] != END_TOKEN
        features = np.zeros((len(FEATURES), len(positions)), np.uint64)
        for feature, distances in zip(features, FEATURES):
            for distance in distances:
                feature += context[distance]
                feature *= GOLDEN_RATIO_64
        return (features >> 33).astype(np.int32)


class ClassTree:
    """The token-to-leaf mapping and the unigram log probabilities at each node of the class tree."""

    def __init__(self, frequent_tokens: np.ndarray, leaf_counts: np.ndarray):
        self._frequent = pd.Index(frequent_tokens)
        self.log_shares = np.log(np.maximum(leaf_counts / leaf_counts.sum(), 1e-300))
        self.biases = []
        for level in range(N_LEVELS):
            counts = (
                leaf_counts.reshape(FAN_OUT**level, FAN_OUT, -1).sum(axis=2) + 1e-30
            )
            probs = counts / counts.sum(axis=1, keepdims=True)
            self.biases.append(np.log(probs).astype(np.float32))

    def leaves(self, hashes: np.ndarray) -> np.ndarray:
        ranks = self._frequent.get_indexer(hashes.view(np.int64))
        return np.where(
            ranks < 0,
            N_DEDICATED_LEAVES + hashes.view(np.int64) % N_SHARED_LEAVES,
            ranks,
        )


@dataclass
class Network:
    """Rows of `FAN_OUT` weights and their use counts, with one region per level and feature."""

    classes: ClassTree
    weights: np.ndarray
    uses: np.ndarray

    @classmethod
    def blank(cls, class_tree: ClassTree, hash_bits: int) -> "Network":
        n_rows = N_LEVELS * len(FEATURES) << hash_bits
        # Align the weights so that each row occupies exactly one cache line.
        buffer = np.zeros((n_rows + 1) * _ROW_DTYPE.itemsize, np.uint8)
        offset = -buffer.ctypes.data % _ROW_DTYPE.itemsize
        weights = np.ndarray((n_rows, FAN_OUT), np.float32, buffer, offset)
        return cls(class_tree, weights, np.zeros(n_rows))

    def log_gains(self, tokens: Tokens) -> np.ndarray:
        """Return ln(model probability / unigram probability) for each token."""
        gains = np.zeros(len(tokens.hashes))
        for chunk, biases, rows, nodes, targets in self._decisions(tokens):
            for batch in _iter_slices(len(nodes), 4 * _BATCH_TOKENS):
                log_prior = biases.take(nodes[batch], axis=0)
                odds, totals = _compute_odds(
                    log_prior, self.weights.take(rows[:, batch], axis=0)
                )
                target_indices = _flat_indices(targets[batch])
                gains[chunk][batch] += np.log(
                    odds.take(target_indices) / totals
                ) - log_prior.take(target_indices)
        return gains

    def descend(self, tokens: Tokens, learning_rate: float) -> None:
        """Run one epoch of mini-batch SGD. A row's step size decays with use, as in AdaGrad."""
        last_writers = np.empty(len(self.weights), np.int16)
        for _, biases, rows, nodes, targets in self._decisions(tokens):
            np.add.at(self.uses, rows.reshape(-1), 1.0)
            steps = -learning_rate / np.sqrt(
                self.uses.take(rows).astype(np.float32) + 16
            )
            stride = -(-len(nodes) // _BATCH_TOKENS) | 1
            for batch in (slice(start, None, stride) for start in range(stride)):
                batch_rows = rows[:, batch].astype(np.intp)
                weights = self.weights.take(batch_rows, axis=0)
                odds, totals = _compute_odds(biases.take(nodes[batch], axis=0), weights)
                odds.reshape(-1)[_flat_indices(targets[batch])] -= totals
                deltas = np.einsum("ft,tc->ftc", steps[:, batch] / totals, odds)
                weights += deltas
                self._store(
                    batch_rows.reshape(-1),
                    weights,
                    deltas.reshape(-1, FAN_OUT),
                    last_writers,
                )

    def _store(
        self,
        rows: np.ndarray,
        new_weights: np.ndarray,
        deltas: np.ndarray,
        last_writers: np.ndarray,
    ) -> None:
        """Write whole rows, then add back element-wise any deltas lost to duplicate row indices."""
        self.weights.view(_ROW_DTYPE).reshape(-1)[rows] = new_weights.view(
            _ROW_DTYPE
        ).reshape(-1)
        last_writers[rows] = write_ids = np.arange(len(rows), dtype=last_writers.dtype)
        overwritten = np.flatnonzero(last_writers.take(rows) != write_ids)
        delta_pairs = deltas.take(overwritten, axis=0).view(np.complex64)
        pair_indices = np.add.outer(
            np.arange(FAN_OUT // 2), rows.take(overwritten) * (FAN_OUT // 2)
        )
        np.add.at(
            self.weights.view(np.complex64).reshape(-1),
            pair_indices.ravel(),
            delta_pairs.T.ravel(),
        )

    def _decisions(self, tokens: Tokens) -> Iterator[tuple]:
        """Yield the slice, biases and per-token rows, node and target for each chunk and level."""
        region_size = len(self.weights) // (N_LEVELS * len(FEATURES))
        region_starts = np.arange(0, len(self.weights), region_size, np.int32).reshape(
            N_LEVELS, -1, 1
        )
        for chunk in _iter_slices(len(tokens.hashes), _STRETCH_TOKENS):
            features = tokens.features(chunk)
            leaves = self.classes.leaves(tokens.hashes[chunk])
            for level, biases in enumerate(self.classes.biases):
                paths = leaves // FAN_OUT ** (N_LEVELS - level - 1)
                nodes = paths // FAN_OUT
                salts = mix64(np.arange(len(biases), dtype=np.uint64)).astype(np.int32)
                rows = ((features ^ salts[nodes]) & region_size - 1) + region_starts[
                    level
                ]
                yield chunk, biases, rows, nodes, paths - FAN_OUT * nodes


def _compute_odds(
    log_prior: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's unnormalized softmax probabilities and their sum."""
    odds = weights.sum(axis=0)
    odds += log_prior
    np.exp(odds.clip(-40, 40, out=odds), out=odds)
    return odds, odds @ np.ones(FAN_OUT, np.float32)


def _flat_indices(targets: np.ndarray) -> np.ndarray:
    return FAN_OUT * np.arange(len(targets)) + targets


def _iter_slices(length: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, length, size))

"""Find short benchmark items inside long documents using size-partitioned MinHash.

MinHash measures Jaccard similarity, which is near zero between an item and a long document that
contains it. Items are therefore partitioned by size, as in LSH Ensemble (Zhu et al. 2016), and each
partition scans the text in overlapping windows of twice its upper size bound. Within a partition,
the containment threshold maps to a Jaccard threshold, which determines the number of hashes needed.
Every candidate is then verified against all shingles of the whole document.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwatch.llm.arrays import (
    to_list_array,
    distinct,
    find,
    counts_to_offsets,
    pieces,
    expand_run_lengths,
)
from chartwatch.llm.words import GOLDEN_RATIO_64, Words, mix64
from chartwatch.session import materialize

_MATCHES_TYPE = "ARRAY<STRUCT<item_id BIGINT, n_shared BIGINT, n_shingles BIGINT>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "n_shared": pa.int64(), "n_shingles": pa.int64()})
)
_MIN_PARTITION_BOUND = 8


@dataclass(frozen=True)
class SearchSettings:
    """A document contains an item if it has ``min_percent`` of the item's ``width``-word shingles.

    ``miss_rate`` bounds the false negative rate for an item that appears contiguously. A benchmark
    of up to ``block_bytes`` of text is broadcast as one index, so no documents are shuffled. A
    larger one is joined to the documents, prefiltered by a broadcast bitmap of ``block_bytes``.
    """

    width: int = 5
    min_percent: int = 80
    miss_rate: float = 1e-6
    block_bytes: int = 16 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return ``doc_id, item_id, n_shared, n_shingles`` for each document and item it contains.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``. Matching ignores ASCII
    case. An item with fewer words than a shingle is too short to indicate contamination and never
    matches; null texts are treated as empty. Ids are passed through, so they may be null, and
    duplicate rows produce duplicate matches. Other columns are ignored. If either table is empty,
    so is the result.
    """
    items = _Items.of(benchmark, settings)
    if items.n_bytes <= settings.block_bytes:
        return docs.select("doc_id", F.inline(_find_matches_by_index(items, settings)))
    matches_df = _find_matches_by_join(docs, items, settings)
    return (
        docs.select("doc_id", _text_digest(docs))
        .join(matches_df, "digest")
        .drop("digest")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return the rows of ``docs`` that have no `find_contamination` match, unchanged."""
    items = _Items.of(benchmark, settings)
    if items.n_bytes <= settings.block_bytes:
        return docs.where(F.size(_find_matches_by_index(items, settings)) == 0)
    matches_df = _find_matches_by_join(docs, items, settings)
    return docs.join(
        matches_df, _text_digest(docs) == matches_df["digest"], "left_anti"
    )


@dataclass(frozen=True)
class _Items:
    """Benchmark ``rows`` with a unique ``item`` key and ``item_id, shingles, upper, signatures``.

    ``n_hashes`` maps each partition's upper size bound to its number of signatures.
    """

    rows: DataFrame
    n_hashes: dict[int, int]
    n_bytes: int

    @classmethod
    def of(cls, benchmark: DataFrame, settings: SearchSettings) -> "_Items":
        shingled_df = benchmark.select(
            F.monotonically_increasing_id().alias("item"),
            F.col("item_id").cast("long"),
            _shingle_set(settings.width).alias("shingles"),
            (F.octet_length("text") + 8).alias("n_bytes"),
        )
        upper = F.expr(
            f"greatest(1L << length(bin(size(shingles) - 1)), {_MIN_PARTITION_BOUND})"
        )
        items_df = (
            materialize(shingled_df)
            .where("size(shingles) > 0")
            .withColumn("upper", upper)
        )
        stats = (
            items_df.groupBy("upper")
            .agg(F.min(F.size("shingles")), F.sum("n_bytes"))
            .collect()
        )
        n_hashes = {
            upper: _required_hash_count(min_size, upper, settings)
            for upper, min_size, _ in stats
        }
        signatures_df = items_df.withColumn("signatures", _item_signatures(n_hashes))
        return cls(signatures_df, n_hashes, sum(n_bytes for *_, n_bytes in stats))


def _required_hash_count(min_size: int, upper: int, settings: SearchSettings) -> int:
    min_overlap = min_size * settings.min_percent / 100
    jaccard = min_overlap / (2 * upper + min_size - min_overlap)
    return math.ceil(math.log(settings.miss_rate) / math.log1p(-jaccard))


def _shingle_set(width: int) -> Column:
    """Return the distinct shingles of ``text`` in unsigned order; empty below ``width`` words."""

    @F.arrow_udf("ARRAY<BIGINT>")
    def shingle_set(texts: pa.Array) -> pa.Array:
        shingle_sets = []
        for chunk in pieces(texts):
            words = Words.of(texts[chunk])
            shingles, offsets = words.shingles(width)
            ends = np.where(words.counts >= width, offsets[1:], offsets[:-1])
            shingle_sets += [
                distinct(shingles[start:end]).view(np.int64)
                for start, end in zip(offsets, ends)
            ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    return shingle_set("text")


def _item_signatures(n_hashes: dict[int, int]) -> Column:
    @F.arrow_udf("ARRAY<BIGINT>")
    def item_signatures(shingle_sets: pa.Array, upper_bounds: pa.Array) -> pa.Array:
        upper_bounds = upper_bounds.to_pylist()
        offsets = counts_to_offsets([n_hashes[upper] for upper in upper_bounds])
        signatures = np.empty(offsets[-1], np.int64)
        for upper in set(upper_bounds):
            item_indices = np.flatnonzero(np.equal(upper_bounds, upper))
            item_sets = shingle_sets.take(item_indices)
            shingles = item_sets.values.to_numpy().astype(np.uint32)
            starts = item_sets.offsets.to_numpy()[:-1]
            for k, multiplier in enumerate(_hash_multipliers(n_hashes[upper])):
                minhashes = np.minimum.reduceat(shingles * multiplier, starts)
                signatures[offsets[item_indices] + k] = _encode_signatures(
                    upper, k, minhashes
                )
        return to_list_array(signatures, offsets)

    return item_signatures.asNondeterministic()("shingles", "upper")


def _encode_signatures(upper: int, k: int, minhashes: np.ndarray) -> np.ndarray:
    """Pack the size partition, hash index and MinHash value into one 64-bit integer."""
    return minhashes.astype(np.int64) | (upper.bit_length() << 56 | k << 32)


def _text_digest(docs: DataFrame) -> Column:
    """Hash the text for use as a join key, since ids may be null or duplicated."""
    return F.unhex(F.sha2(docs["text"], 256)).alias("digest")


def _find_matches_by_join(
    docs: DataFrame, items: _Items, settings: SearchSettings
) -> DataFrame:
    """Return ``digest, item_id, n_shared, n_shingles`` per distinct text and item it contains."""
    texts_df = docs.select(_text_digest(docs), "text")
    item_signatures_df = materialize(
        items.rows.select("item", F.explode("signatures").alias("signature"))
    )
    doc_signatures_df = _window_signatures(
        texts_df, item_signatures_df, items.n_hashes, settings
    )
    candidates_df = materialize(
        doc_signatures_df.join(item_signatures_df, "signature")
        .select("digest", "item")
        .distinct()
    )
    candidate_texts_df = texts_df.join(candidates_df, "digest", "left_semi").distinct()
    doc_shingles_df = candidate_texts_df.select(
        "digest", _shingle_set(settings.width).alias("present")
    )
    item_shingles_df = items.rows.select("item", "item_id", "shingles")
    overlap_df = (
        candidates_df.join(item_shingles_df, "item")
        .join(doc_shingles_df, "digest")
        .selectExpr(
            "digest",
            "item_id",
            "bigint(size(array_intersect(present, shingles))) AS n_shared",
            "bigint(size(shingles)) AS n_shingles",
        )
    )
    return materialize(
        overlap_df.where(f"100 * n_shared >= {settings.min_percent} * n_shingles")
    )


def _window_signatures(
    texts_df: DataFrame,
    item_signatures_df: DataFrame,
    n_hashes: dict[int, int],
    settings: SearchSettings,
) -> DataFrame:
    """Return ``digest, signature`` for text windows, prefiltered by a bitmap of item signatures."""
    bitmap = np.zeros(settings.block_bytes // 8 + 1, np.int64)
    n_bits = 64 * len(bitmap) - 1
    bits_df = item_signatures_df.selectExpr(f"signature % {n_bits} AS bit")
    bitmap_words = (
        bits_df.groupBy(F.expr("bit DIV 64"))
        .agg(F.expr("bit_or(1L << int(bit % 64))"))
        .toArrow()
    )
    bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
    broadcast_bitmap = texts_df.sparkSession.sparkContext.broadcast(bitmap)

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in pieces(batch["text"])
        ):
            for windows in _iter_window_minhashes(
                *Words.of(rows["text"]).shingles(settings.width), n_hashes
            ):
                bit_indices = (
                    _encode_signatures(windows.upper, windows.k, windows.minima)
                    % n_bits
                )
                is_set = (
                    broadcast_bitmap.value[bit_indices >> 6] >> (bit_indices & 63) & 1
                )
                text_indices, minhashes = windows.holders(np.flatnonzero(is_set))
                if len(text_indices):
                    signatures = _encode_signatures(windows.upper, windows.k, minhashes)
                    yield pa.record_batch(
                        {
                            "digest": rows["digest"].take(text_indices),
                            "signature": signatures,
                        }
                    )

    return texts_df.mapInArrow(compute_signatures, "digest BINARY, signature BIGINT")


def _find_matches_by_index(items: _Items, settings: SearchSettings) -> Column:
    """Return a column of the items contained in ``text``, using a broadcast index."""
    sc = items.rows.sparkSession.sparkContext
    index = sc.broadcast(ItemIndex(items.rows.toArrow(), settings))

    @F.arrow_udf(_MATCHES_TYPE)
    def contained_items(texts: pa.Array) -> pa.Array:
        results = [
            matches
            for chunk in pieces(texts)
            for matches in index.value.search(texts[chunk])
        ]
        return pa.array(results, _MATCHES_ARROW_TYPE)

    return contained_items.asNondeterministic()("text")


@dataclass(frozen=True)
class _WindowMinHashes:
    """The k-th MinHash of each sliding window of ``2 * upper`` shingles, with stride ``upper``."""

    upper: int
    k: int
    minima: np.ndarray
    permuted: np.ndarray
    offsets: np.ndarray

    def holders(self, window_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Locate the given windows' minima and return the distinct (text index, MinHash) pairs."""
        positions = window_indices[:, None] * self.upper + np.arange(2 * self.upper)
        positions = positions[
            self.permuted[positions] == self.minima[window_indices, None]
        ]
        positions = positions[positions < self.offsets[-1]]
        text_indices = np.searchsorted(self.offsets, positions, "right") - 1
        pairs = distinct(text_indices << 32 | self.permuted[positions])
        return pairs >> 32, pairs.astype(np.uint32)


def _iter_window_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, n_hashes: dict[int, int]
) -> Iterator[_WindowMinHashes]:
    """Yield window MinHashes for each hash function and size partition.

    Windows may cross text boundaries, which does not affect their size bound.
    """
    max_upper = max(n_hashes)
    padded = np.ones((len(shingles) // max_upper + 2) * max_upper, np.uint32)
    padded[: len(shingles)] = shingles
    for k, multiplier in enumerate(_hash_multipliers(max(n_hashes.values()))):
        permuted = stride_mins = padded * multiplier
        for upper in sorted(upper for upper, n in n_hashes.items() if k < n):
            while len(stride_mins) * upper > len(padded):
                stride_mins = np.minimum(stride_mins[::2], stride_mins[1::2])
            yield _WindowMinHashes(
                upper,
                k,
                np.minimum(stride_mins[:-1], stride_mins[1:]),
                permuted,
                offsets,
            )


@dataclass(frozen=True)
class _Partition:
    """A partition of similarly sized items. Row k holds their k-th MinHash values, sorted."""

    minima: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, signatures: pa.ChunkedArray, item_indices: np.ndarray) -> "_Partition":
        flat_signatures = (
            signatures.take(item_indices).combine_chunks().flatten().to_numpy()
        )
        minhashes = flat_signatures.reshape(len(item_indices), -1).T.astype(
            np.uint32, order="C"
        )
        order = np.argsort(minhashes, axis=1)
        return cls(np.take_along_axis(minhashes, order, axis=1), item_indices[order])

    def hits(self, windows: _WindowMinHashes) -> tuple[np.ndarray, np.ndarray]:
        """Return the text and item indices of pairs that share a window's MinHash."""
        item_minhashes = self.minima[windows.k]
        text_indices, values = windows.holders(find(item_minhashes, windows.minima)[0])
        starts = np.searchsorted(item_minhashes, values)
        hit_indices, positions = expand_run_lengths(
            np.searchsorted(item_minhashes, values, "right") - starts
        )
        return (
            text_indices[hit_indices],
            self.items[windows.k, starts[hit_indices] + positions],
        )


class ItemIndex:
    """An in-memory index of item shingle sets and their MinHash values by size partition."""

    def __init__(self, items: pa.Table, settings: SearchSettings):
        self._settings = settings
        self._ids = items["item_id"].to_pylist()
        self._sets = [
            shingles.values.to_numpy().view(np.uint64) for shingles in items["shingles"]
        ]
        upper_bounds = items["upper"].to_pylist()
        self._partitions = {
            upper: _Partition.of(
                items["signatures"], np.flatnonzero(np.equal(upper_bounds, upper))
            )
            for upper in set(upper_bounds)
        }

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """For each text, return ``(item_id, n_shared, n_shingles)`` for every item it contains."""
        shingles, offsets = Words.of(texts).shingles(self._settings.width)
        matches = [[] for _ in range(len(texts))]
        if not self._partitions:
            return matches
        text_indices, item_indices = self._candidates(shingles, offsets)
        bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        for i, (start, end) in enumerate(pairwise(bounds)):
            if start < end:
                doc_shingles = distinct(shingles[offsets[i] : offsets[i + 1]])
                matches[i] = list(self._verified(doc_shingles, item_indices[start:end]))
        return matches

    def _verified(
        self, doc_shingles: np.ndarray, item_indices: np.ndarray
    ) -> Iterator[tuple]:
        for i in item_indices:
            n_shared = len(find(doc_shingles, self._sets[i])[0])
            n_shingles = len(self._sets[i])
            if 100 * n_shared >= self._settings.min_percent * n_shingles:
                yield self._ids[i], n_shared, n_shingles

    def _candidates(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the text and item indices of the distinct candidate pairs, sorted by text."""
        n_hashes = {
            upper: len(partition.minima)
            for upper, partition in self._partitions.items()
        }
        pairs = np.empty(0, np.int64)
        for windows in _iter_window_minhashes(shingles, offsets, n_hashes):
            text_indices, item_indices = self._partitions[windows.upper].hits(windows)
            pairs = distinct(
                np.concatenate([pairs, text_indices * len(self._sets) + item_indices])
            )
        return np.divmod(pairs, len(self._sets))


def _hash_multipliers(n_hashes: int) -> np.ndarray:
    """Return odd multipliers, each giving a random permutation of well-mixed 32-bit hashes."""
    return (
        mix64(np.arange(1, n_hashes + 1, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
            np.uint32
        )
        | 1
    )

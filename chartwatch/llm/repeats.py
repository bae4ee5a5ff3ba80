"""Exact substring deduplication by merging Burrows-Wheeler transforms (BWTs).

A global suffix sort of the corpus would cost one shuffle per merge round. Instead, the text is
split into segments keyed by `anchors`, so that equal windows land in the same bucket:

1. An aggregation (`census`) finds repeated anchors. Windows with any other anchor are unique and
   are not shuffled. Windows with a *skewed* anchor, a phrase seen in very many contexts, are
   aggregated again with the full window as the anchor, so bucket size does not grow with the corpus.
2. Each bucket's segments are hash-partitioned into shards, and each shard is suffix-sorted into a
   BWT.
3. The BWTs of a bucket are merged by interleave refinement (`bwt`). This yields the longest common
   prefix (LCP) lengths, and hence the intervals of equal windows and the first occurrence in each.
4. Each block receives the first occurrences among the windows it sent, and removes the rest.

Hashes are used only for partitioning. Window equality is decided by comparing bytes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwatch.llm import bwt
from chartwatch.llm.anchors import Text
from chartwatch.llm.arrays import (
    to_list_array,
    byte_view,
    find,
    counts_to_offsets,
    find_runs,
)
from chartwatch.llm.census import (
    SHUFFLE_SCHEMA,
    Blocks,
    KeyedAggregator,
    serialize_records,
    deserialize_records,
    pack_records,
    task_count,
    unpack_records,
)

_ANCHOR_BYTES = 32
# Corpus bytes per bucket, sized so that a bucket's merge fits in the CPU cache.
_BUCKET_BYTES, _SHARDS_PER_BUCKET = 1 << 18, 4

# `variety` is a bitmap sketch of an anchor's cardinality: one in 256 distinct segments sets a bit.
# An anchor is considered skewed once 16 bits are set, at about 5,000 distinct segments.
_ANCHORS = KeyedAggregator(variety=("<u8", np.bitwise_or))
_SEGMENTS_PER_BIT, _CROWDED_BITS = 256, 16

_NO_ID = np.iinfo(np.int64).max
_ORIGIN = np.dtype(
    [("doc_id", "<i8"), ("block", "<i4"), ("start", "<i4"), ("length", "<i4")]
)
_RANGE = np.dtype([("start", "<i4"), ("stop", "<i4")])

_SEGMENTS = "shard BIGINT, segment BINARY, doc_id BIGINT, block INT, start INT"
_SHARDS = "bucket BIGINT, transform BINARY, records BINARY"
_CLEANED = """doc_id BIGINT, n_bytes BIGINT, kept BINARY,
    removed ARRAY<STRUCT<start BIGINT, end BIGINT>>"""


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, block_bytes: int | None = None
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-long substring that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by start offset. Substrings never span documents,
    may overlap, and are matched against the original input. For each ``doc_id, text`` row, the
    output has the ``doc_id``, the UTF-8 length ``n_bytes``, the ``kept`` bytes, the maximal
    ``removed`` ranges, and ``text``: the kept bytes decoded with U+FFFD for any split character.

    Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD up front. Null ids sort
    last. Rows that share an id are separate documents in a deterministic order, so a duplicate row
    has its text removed. Other columns are ignored, and empty input gives an empty result.
    """
    if min_bytes < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    blocks = Blocks.of(
        docs.select("doc_id", F.make_valid_utf8("text").alias("text")), block_bytes
    )
    processor = _BlockProcessor(
        min_bytes, max(blocks.n_bytes // _BUCKET_BYTES, 4 * blocks.count)
    )
    n_tasks = task_count(docs, blocks.count)
    rounds = []
    for level in range(len(processor.widths)):
        rounds.append(
            _ANCHORS.take(
                blocks, partial(processor.observe, level), _union_shuffle_rounds(rounds)
            )
        )
    segments = blocks.apply(
        processor.send_segments, _SEGMENTS, _union_shuffle_rounds(rounds)
    )
    deduplicated = (
        segments.repartition(n_tasks, "shard")
        .groupBy("shard", "segment")
        .agg(F.min(F.struct("doc_id", "block", "start")).alias("origin"))
        .select("shard", "segment", "origin.*")
    )
    shards = deduplicated.groupBy("shard").applyInArrow(_transform_shard, _SHARDS)
    buckets = shards.repartition(n_tasks, "bucket").groupBy("bucket")
    rounds.append(
        buckets.applyInArrow(
            lambda rows: _first_windows(rows, min_bytes), SHUFFLE_SCHEMA
        )
    )
    cleaned = blocks.apply(processor.remove, _CLEANED, _union_shuffle_rounds(rounds))
    return cleaned.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))


def _union_shuffle_rounds(rounds: Sequence[DataFrame]) -> DataFrame | None:
    """Union the messages of all shuffle rounds, tagged by ``round``, or return None if no rounds."""
    tagged = [
        messages.withColumn("round", F.lit(number))
        for number, messages in enumerate(rounds)
    ]
    return reduce(DataFrame.unionByName, tagged) if rounds else None


@dataclass(frozen=True)
class _BlockProcessor:
    """Per-block passes. Each recomputes the segments, which is cheaper than persisting them."""

    window: int
    n_buckets: int

    @property
    def widths(self) -> list[int]:
        return sorted({min(_ANCHOR_BYTES, self.window), self.window})

    def observe(self, level: int, rows: pa.Table, messages: pa.Table | None) -> dict:
        """Return anchor keys and sketch bits for the windows that earlier levels left unresolved."""
        text = Text.of(rows, self.window)
        _, unresolved = self._route(text, messages, level)
        segments = text.segments(unresolved, self.widths[level])
        quotients, remainders = np.divmod(segments["content"], _SEGMENTS_PER_BIT)
        bits = (remainders == 0).astype(np.uint64) << quotients % 64
        return {"key": segments["anchor"], "variety": bits}

    def send_segments(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        """Return the block's first occurrence of each segment that may contain a duplicate."""
        text = Text.of(rows, self.window)
        segments = np.concatenate(self._route(text, messages, len(self.widths))[0])
        data, first_seen = text.data.tobytes(), {}
        order = np.argsort(segments["start"])
        starts = segments["start"][order]
        ends = segments["stop"][order] + self.window - 1
        for index, start, end in zip(order.data, starts.data, ends.data):
            first_seen.setdefault(data[start:end], index)
        candidates = segments.take(np.fromiter(first_seen.values(), np.int64))
        bucket = candidates["anchor"] % self.n_buckets
        shard_in_bucket = (candidates["content"] >> 32) % _SHARDS_PER_BUCKET
        return pa.table(
            {
                "shard": (bucket * _SHARDS_PER_BUCKET + shard_in_bucket).astype(
                    np.int64
                ),
                "segment": pa.array(first_seen.keys(), pa.binary()),
                "doc_id": text.ids.fill_null(_NO_ID).take(
                    text.owners(candidates["start"])
                ),
                "block": pa.repeat(rows["block"][0], len(candidates)),
                "start": candidates["start"].copy(),
            }
        )

    def remove(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        """Remove every window that was sent to a bucket and is not a first occurrence."""
        text = Text.of(rows, self.window)
        first_ranges = unpack_records(
            _filter_by_round(messages, len(self.widths)), _RANGE
        )
        is_first = text.marks(
            np.sort(first_ranges["start"]), np.sort(first_ranges["stop"])
        )
        candidates, _ = self._route(text, messages, len(self.widths))
        is_candidate = np.logical_or.reduce(
            [text.marks(segs["start"], segs["stop"]) for segs in candidates]
        )
        starts, ends = text.cover(is_candidate & ~is_first)
        doc_starts = text.offsets[text.owners(starts)]
        bounds = np.searchsorted(starts, text.offsets)
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        kept_offsets = text.offsets - counts_to_offsets(ends - starts)[bounds]
        buffers = [kept_offsets.astype(np.int32), text.data[~text.marks(starts, ends)]]
        kept = pa.Array.from_buffers(
            pa.binary(), len(rows), [None, *map(pa.py_buffer, buffers)]
        )
        n_bytes = np.diff(text.offsets)
        removed = to_list_array(spans, bounds)
        return pa.table(
            {"doc_id": text.ids, "n_bytes": n_bytes, "kept": kept, "removed": removed}
        )

    def _route(
        self, text: Text, messages: pa.Table | None, n_levels: int
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the segments that each level sends to buckets, and a mask of unresolved windows."""
        candidates, unresolved = [], text.window_starts()
        for level, width in enumerate(self.widths[:n_levels]):
            segments = text.segments(unresolved, width)
            anchor_stats = _ANCHORS.read(_filter_by_round(messages, level))
            segment_idx, stats_idx = find(anchor_stats["key"], segments["anchor"])
            is_high_cardinality = (
                np.bitwise_count(anchor_stats["variety"][stats_idx]) >= _CROWDED_BITS
            )
            is_skewed = is_high_cardinality & (width < self.window)
            candidates.append(segments.take(segment_idx[~is_skewed]))
            skewed = segments.take(segment_idx[is_skewed])
            unresolved = text.marks(skewed["start"], skewed["stop"])
        return candidates, unresolved


def _filter_by_round(messages: pa.Table, number: int) -> pa.Table:
    return messages.filter(pc.equal(messages["round"], number))


def _transform_shard(segments: pa.Table) -> pa.Table:
    """Compute the BWT of a shard's segments, with their source locations in ``records``."""
    data, offsets = byte_view(segments["segment"])
    transform, order = bwt.transform(data, offsets)
    columns = [segments[name].to_numpy() for name in ("doc_id", "block", "start")]
    origins = np.rec.fromarrays([*columns, np.diff(offsets)], dtype=_ORIGIN).take(order)
    bucket = segments["shard"][0].as_py() // _SHARDS_PER_BUCKET
    return pa.table(
        {
            "bucket": [bucket],
            "transform": [serialize_records(transform)],
            "records": [serialize_records(origins)],
        }
    )


def _first_windows(bucket: pa.Table, window: int) -> pa.Table:
    """Return shuffle messages listing each block's ranges of first-occurrence windows.

    Positions are offsets into the bucket's segments, concatenated in corpus order.
    """
    shards = bwt.Shards.of(
        [
            deserialize_records(shard, np.dtype(np.uint8))
            for shard in bucket["transform"]
        ]
    )
    interleave, lcp = shards.merge(window)

    origins = unpack_records(bucket, _ORIGIN)
    order = np.lexsort([origins["start"], origins["block"], origins["doc_id"]])
    origins = origins.take(order)
    offsets = counts_to_offsets(origins["length"] + 1)
    positions = shards.locate((offsets[1:] - 1)[np.argsort(order)])

    interval_starts = np.flatnonzero(lcp < window)
    is_first = np.zeros(len(positions), bool)
    is_first[np.minimum.reduceat(positions[interleave], interval_starts)] = True
    is_first[offsets[1:, None] - np.arange(1, window + 1)] = False

    starts, stops = find_runs(is_first)
    segment_idx = np.searchsorted(offsets, starts, "right") - 1
    shift = origins["start"][segment_idx] - offsets[segment_idx]
    ranges = np.rec.fromarrays([starts + shift, stops + shift], dtype=_RANGE)
    return pack_records(ranges, origins["block"][segment_idx])

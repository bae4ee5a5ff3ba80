"""Classify series from individual readings, allowing out-of-order arrivals and corrections.

The state for each series or window is a 60-slot ring buffer. A reading maps to the slot given by
its step number modulo 60, and each slot keeps the maximum (step, time received, value). Since max
is associative and commutative, each task pre-aggregates its readings into one buffer per key, and
only buffers are shuffled and merged into the state. This bounds the state per key and avoids skew
from hot series.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwatch.domain import SERIES_LENGTH
from chartwatch.functions.numbers import floor_div, is_finite
from chartwatch.model.classifier import Classifier
from chartwatch.operators.scoring import score
from chartwatch.streaming.job import StreamJob

_READING_COLUMNS = ["step_no", "received_at", "reading"]
# Per-task batch sizes: readings buffered before aggregating, and ring buffers per output batch.
_READINGS_AT_ONCE, _RINGS_AT_ONCE = 1 << 20, 4096


def classify_windows(steps: DataFrame, model: Classifier, folder: str) -> StreamJob:
    """Classify each window as soon as it is complete, and reclassify it after a correction."""
    key_cols = ["series_id", "window_no"]
    windows = _get_latest_steps(
        steps.withColumn("window_no", floor_div("step_no", SERIES_LENGTH)), key_cols
    )
    scored = score(windows.where(f"n_recent = {SERIES_LENGTH}"), model, "series")
    predictions = scored.select(*key_cols, "class_name", "confidence")
    return StreamJob.upserting(predictions, key_cols, folder)


def track_series_status(steps: DataFrame, model: Classifier, folder: str) -> StreamJob:
    """Classify each series from its latest 60 steps. The class is null while any are missing."""
    scored = score(_get_latest_steps(steps, ["series_id"]), model, "series")
    output_df = scored.select(
        "series_id", "last_step", "n_recent", "class_name", "confidence"
    )
    return StreamJob.upserting(output_df, ["series_id"], folder)


def _get_latest_steps(steps: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return ``last_step``, ``n_recent`` and ``series`` for each key.

    ``n_recent`` counts how many of the 60 steps ending at ``last_step`` are present. ``series`` is
    null unless all of them are.
    """
    slot_aggs = ", ".join(f"max(ring[{slot}])" for slot in range(SERIES_LENGTH))
    buffers = (
        _build_partition_ring_buffers(steps, key_cols)
        .groupBy(*key_cols)
        .agg(F.expr(f"array({slot_aggs}) AS ring"))
    )
    recent_expr = f"sort_array(filter(ring, entry -> entry.step_no > last_step - {SERIES_LENGTH}))"
    return (
        buffers.selectExpr("*", "array_max(ring).step_no AS last_step")
        .selectExpr(
            *key_cols, "last_step", f"explode(array({recent_expr}.reading)) AS recent"
        )
        .selectExpr(
            *key_cols,
            "last_step",
            "size(recent) AS n_recent",
            f"IF(size(recent) = {SERIES_LENGTH}, recent, NULL) AS series",
        )
    )


def _build_partition_ring_buffers(steps: DataFrame, key_cols: list[str]) -> DataFrame:
    """Pre-aggregate each partition's finite readings into a ``ring`` buffer per key."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            pending.append(batch)
            if sum(map(len, pending)) >= _READINGS_AT_ONCE:
                yield from _iter_ring_buffers(pa.concat_batches(pending), key_cols)
                pending = []
        if pending:
            yield from _iter_ring_buffers(pa.concat_batches(pending), key_cols)

    readings = steps.where(is_finite("reading")).select(*key_cols, *_READING_COLUMNS)
    buffer_col = F.array(F.struct(*_READING_COLUMNS)).alias("ring")
    return readings.mapInArrow(
        aggregate_partition, readings.select(*key_cols, buffer_col).schema.toNullable()
    )


def _iter_ring_buffers(
    readings: pa.RecordBatch, key_cols: list[str]
) -> Iterator[pa.RecordBatch]:
    slots = readings["step_no"].to_numpy() % SERIES_LENGTH
    keys, values = (
        [readings[name].to_numpy() for name in names]
        for names in (key_cols, _READING_COLUMNS)
    )
    order = np.lexsort([*keys, slots, *values][::-1])
    is_key_end = np.append(
        np.any([np.diff(column[order]) for column in keys], axis=0), True
    )
    flat_slots = (np.cumsum(is_key_end) - is_key_end) * SERIES_LENGTH + slots[order]
    is_latest = np.append(np.diff(flat_slots) != 0, True)
    flat_slots = flat_slots[is_latest]
    latest_indices = order[is_latest]
    key_indices = order[is_key_end]
    structs = readings.select(_READING_COLUMNS).to_struct_array()
    for start in range(0, len(key_indices), _RINGS_AT_ONCE):
        key_batch = readings.select(key_cols).take(
            key_indices[start : start + _RINGS_AT_ONCE]
        )
        batch_slice = slice(
            *np.searchsorted(
                flat_slots, np.array([start, start + len(key_batch)]) * SERIES_LENGTH
            )
        )
        row_indices = np.ma.masked_all(len(key_batch) * SERIES_LENGTH, np.int64)
        row_indices[flat_slots[batch_slice] - start * SERIES_LENGTH] = latest_indices[
            batch_slice
        ]
        offsets = np.arange(len(key_batch) + 1, dtype=np.int32) * SERIES_LENGTH
        buffers = pa.ListArray.from_arrays(offsets, structs.take(pa.array(row_indices)))
        yield key_batch.append_column("ring", buffers)

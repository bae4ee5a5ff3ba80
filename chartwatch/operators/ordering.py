"""Exact row numbers and running aggregates for groups that are too large for one task.

A standard window function sorts an entire group in one task. These operators split each group into
ordered ranges called *slices*. Slices are processed independently, and the group-level window runs
over only one summary row per slice.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwatch.operators.lookup import lookup_join
from chartwatch.session import truncate_lineage, get_shuffle_partitions, materialize

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
# Target minimum number of rows per slice when shuffling a group.
_MIN_SLICE_ROWS = 2048


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``.

    Group columns must not be null.
    """
    sliced = truncate_lineage(_range_partition(df, [*group_cols, *order_by]))
    return number_presorted_rows(sliced, group_cols, ["_slice"]).drop("_slice")


def number_presorted_rows(
    df: DataFrame, group_cols: Sequence[str], slice_by: Sequence[str]
) -> DataFrame:
    """Number rows like `number_rows`, assuming each slice is already sorted in a single partition.

    ``df`` is read twice and must have the same partitioning both times. The slice summaries are
    materialized so their size is known: if they are small enough to broadcast, ``df`` is not
    shuffled.
    """
    keys = [*group_cols, *slice_by]
    with_id = df.withColumn("_serial", F.monotonically_increasing_id())
    sizes = with_id.groupBy(*keys).agg(
        F.expr("count(*) AS _size"), F.expr("min(_serial) AS _first")
    )
    joined = with_id.join(
        materialize(_with_slice_offsets(sizes, group_cols, slice_by)), keys
    )
    joined = joined.withColumn("position", F.expr("_start + _serial - _first"))
    return joined.select(*df.columns, "position", "group_size")


def shuffle_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    seed: int | None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add each row's ``position`` in a seeded permutation of its group, and the ``group_size``.

    Rows are ordered by a hash of the optional seed and the unique key ``key_cols``, so the result
    is independent of input order and cluster configuration. Without groups, the output partitions
    also follow this order.
    """
    hash_inputs = key_cols if seed is None else [f"{int(seed)}L", *key_cols]
    hash_expr = f"xxhash64({', '.join(hash_inputs)})"
    slice_keys = [*group_cols, "_slice"]
    rank = F.expr(
        f"row_number() {_over_clause(slice_keys, [hash_expr, *key_cols])} - 1"
    )
    if group_cols:
        sliced = slice_groups(df, hash_expr, group_cols)
        sizes = sliced.groupBy(*slice_keys).agg(F.expr("count(*) AS _size"))
        offsets = _with_slice_offsets(sizes, group_cols, ["_slice"])
        joined = sliced.withColumn("_rank", rank).join(offsets, slice_keys)
        return joined.selectExpr(
            *df.columns, "_start + _rank AS position", "group_size"
        )

    n_slices = get_shuffle_partitions(df.sparkSession)
    sliced = df.withColumn("_slice", _hash_to_slice(hash_expr, n_slices))
    sizes = dict(sliced.groupBy("_slice").count().collect())
    *starts, total = accumulate(
        (sizes.get(slice_id, 0) for slice_id in range(n_slices)), initial=0
    )
    n_tasks = min(math.ceil(total / _MIN_SLICE_ROWS) or 1, n_slices)
    slices_per_task = math.ceil(n_slices / n_tasks)
    merged = sliced.withColumn("_slice", F.expr(f"int(_slice DIV {slices_per_task})"))
    start = F.expr(
        f"array({', '.join(f'{start}L' for start in starts[::slices_per_task])})[_slice]"
    )
    position_cols = {"position": start + rank, "group_size": F.lit(total).cast("long")}
    return (
        merged.repartitionById(n_tasks, "_slice")
        .withColumns(position_cols)
        .drop("_slice")
    )


def slice_groups(df: DataFrame, hash_expr: str, group_cols: Sequence[str]) -> DataFrame:
    """Add ``_slice``, which splits each group into equal ranges of the 64-bit ``hash_expr``.

    The slice count is proportional to the group size, capped at the number of shuffle partitions.
    """
    max_slices = get_shuffle_partitions(df.sparkSession)
    n_slices = F.expr(
        f"least(ceil(count(*) / {_MIN_SLICE_ROWS}), {max_slices}) AS _n_slices"
    )
    large_groups = materialize(
        df.groupBy(*group_cols).agg(n_slices).where("_n_slices > 1")
    )
    joined = lookup_join(
        df, large_groups, group_cols, f"pmod({hash_expr}, {max_slices} * 4096L)"
    )
    return joined.withColumn(
        "_slice", _hash_to_slice(hash_expr, "nvl(_n_slices, 1)")
    ).drop("_n_slices")


def running_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    conditions: Mapping[str, str],
) -> DataFrame:
    """Add a per-group running count for each named condition, including the current row.

    Group columns must not be null.
    """
    sliced = truncate_lineage(_range_partition(df, [*group_cols, *order_by]))
    keys = [*group_cols, "_slice"]
    window = _over_clause(keys, order_by, "ROWS UNBOUNDED PRECEDING")
    counts = (
        f"count_if({condition}) {window} AS {name}"
        for name, condition in conditions.items()
    )
    local_counts = sliced.selectExpr("*", *counts)
    last_row = F.max(F.struct(*group_cols, *conditions)).alias("_last")
    slice_ends = (
        local_counts.groupBy("_slice").agg(last_row).select("_slice", "_last.*")
    )
    slice_offsets = slice_ends.selectExpr(
        *group_cols,
        f"lead(_slice) {_over_clause([], ['_slice'])} AS _slice",
        *(
            f"sum({name}) {_over_clause(group_cols, ['_slice'])} AS _{name}"
            for name in conditions
        ),
    )
    joined = local_counts.join(F.broadcast(slice_offsets), keys, "left")
    return joined.selectExpr(
        *df.columns, *(f"{c} + nvl(_{c}, 0) AS {c}" for c in conditions)
    )


def running_max(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    value: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the per-group running maximum of ``value`` including the current row.

    Values are wrapped in a struct prefixed with the group key, so they sort after all values from
    earlier groups. Only one maximum per slice is carried forward, regardless of the group count.
    """
    order_by = [*group_cols, *order_by]
    keyed_value = f"struct({', '.join([*group_cols, value])} AS _value)"
    sliced = truncate_lineage(_range_partition(df, order_by))
    slice_max = sliced.groupBy("_slice").agg(F.expr(f"max({keyed_value}) AS _peak"))
    preceding_window = _over_clause([], ["_slice"], _PRECEDING_ROWS_FRAME)
    preceding_max = slice_max.selectExpr(
        "_slice", f"max(_peak) {preceding_window} AS _carried"
    )
    local_max = sliced.selectExpr(
        "*", f"max({keyed_value}) {_over_clause(['_slice'], order_by)} AS _local"
    )
    joined = local_max.join(F.broadcast(preceding_max), "_slice")
    return joined.selectExpr(
        *df.columns, f"greatest(_carried, _local)._value AS {output_col}"
    )


def _hash_to_slice(hash_expr: str, n_slices: int | str) -> Column:
    return F.expr(
        f"int(shiftright((shiftright({hash_expr}, 32) + {1 << 31}) * {n_slices}, 32))"
    )


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows, keeping partitions balanced even with skewed keys.

    The source partition ID is the tiebreaker. It spreads heavily duplicated keys across partitions
    and is stable across task retries.
    """
    partitioned = df.withColumn("_from", F.spark_partition_id()).repartitionByRange(
        *order_by, "_from"
    )
    ordered = partitioned.sortWithinPartitions(*order_by).drop("_from")
    return ordered.withColumn("_slice", F.spark_partition_id())


def _with_slice_offsets(
    sizes: DataFrame, group_cols: Sequence[str], slice_by: Sequence[str]
) -> DataFrame:
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return sizes.selectExpr(
        "*",
        f"coalesce(sum(_size) {_over_clause(group_cols, slice_by, _PRECEDING_ROWS_FRAME)}, 0) AS _start",
        f"sum(_size) {_over_clause(group_cols, slice_by, unbounded_frame)} AS group_size",
    )


def _over_clause(
    partition_by: Sequence[str], order_by: Sequence[str], frame: str = ""
) -> str:
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    return f"OVER ({partition_clause} ORDER BY {', '.join(order_by)} {frame})"

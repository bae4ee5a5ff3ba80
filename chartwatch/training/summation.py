"""Deterministic vector summation, with bitwise identical results regardless of partitioning.

Floating-point addition is not associative, and training amplifies rounding differences, so indexed
vectors are summed in a fixed binary tree. A task with an aligned power-of-two block of vectors
reduces a complete subtree, which also bounds the input size of each task.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAN_IN = 64


def sum_pairwise(indexed_vectors: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
    """Sum indexed vectors pairwise, treating shorter vectors as zero-padded."""
    level = dict(indexed_vectors)
    while len(level) > 1:
        parents = {}
        for index, vector in level.items():
            shorter, longer = sorted(
                [parents.get(index // 2, vector[:0]), vector], key=len
            )
            parents[index // 2] = total = longer.copy()
            total[: len(shorter)] += shorter
        level = parents
    return level.popitem()[1]


def sum_parts(table: pa.Table) -> np.ndarray:
    """Apply `sum_pairwise` to the ``vector`` column, indexed by ``part``."""
    return sum_pairwise(zip(table["part"].to_pylist(), table["vector"].to_numpy()))


def tree_reduce_parts(
    vectors_df: DataFrame,
    key_cols: Sequence[str],
    n_parts: int,
    down_to: int = 1,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Tree-reduce each key's ``vector`` from ``n_parts`` to at most ``down_to`` partial sums."""

    def sum_group(table: pa.Table) -> pa.Table:
        first_row = table.slice(0, 1)
        merged = {"part": first_row["parent"], "vector": [sum_parts(table)]}
        return pa.table({key: first_row[key] for key in key_cols} | merged)

    while n_parts > down_to:
        parent = F.expr(f"part DIV {fan_in}")
        grouped = vectors_df.withColumn("parent", parent).groupBy(*key_cols, "parent")
        vectors_df = grouped.applyInArrow(sum_group, vectors_df.schema)
        n_parts = -(-n_parts // fan_in)
    return vectors_df

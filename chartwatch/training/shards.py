"""Partition labelled series once into numeric shards that later passes read without a shuffle.

Examples are sorted by a hash of their key and split into fixed-size *replicas*, which depend only
on the data. A *shard* is the set of replicas processed by one task. Its size depends on the
cluster but does not affect results.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwatch.model.classifier import unpack_series
from chartwatch.model.descent import Settings
from chartwatch.operators.ordering import shuffle_rows
from chartwatch.session import cached, truncate_lineage
from chartwatch.training.summation import (
    FAN_IN,
    sum_pairwise,
    sum_parts,
    tree_reduce_parts,
)

# About 16 MB of readings. A shard exceeds this limit only if a single replica does.
MAX_SHARD_EXAMPLES = 1 << 15
# Halving a shard of this size or smaller would save less than the overhead of the extra task.
_SMALL_SHARD_EXAMPLES = 1 << 12

_PACKED_SCHEMA = "series BINARY, labels BINARY, folds BINARY"
_VECTOR_SCHEMA = "item BIGINT, part BIGINT, vector ARRAY<DOUBLE>"


class NoExamples(ValueError):
    """Raised when a required data split is empty."""


class Replica(NamedTuple):
    """One replica's examples, in shuffled order. ``series`` has shape (examples, steps)."""

    series: np.ndarray
    labels: np.ndarray
    folds: np.ndarray

    def where(self, selector: np.ndarray | slice) -> "Replica":
        """Select examples by mask, index array or slice."""
        return Replica(*(array[selector] for array in self))

    def without(self, fold: int | None) -> "Replica":
        """Exclude the examples in ``fold``, or keep all of them if it is None."""
        return self if fold is None else self.where(self.folds != fold)


def replicas_per_shard(n_examples: int, replica_size: int, cores: int) -> int:
    """Return the smallest power of two giving at most one task per core, up to the shard limit."""
    target_size = (
        1 << max(math.ceil(n_examples / replica_size / cores) - 1, 0).bit_length()
    )
    return min(
        target_size, 1 << (max(MAX_SHARD_EXAMPLES // replica_size, 1).bit_length() - 1)
    )


def plan_shards(
    n_examples: int, replica_size: int, cores: int
) -> list[tuple[int, int]]:
    """Return (replicas per shard, shard count) pairs in execution order.

    Tasks run in waves of one per core. If the last wave would leave a quarter of the cores idle,
    its shards are halved and the remainder is planned the same way. Sizes are non-increasing powers
    of two, so every shard is a complete subtree of the reduction tree over all replicas.
    """
    plan, remaining = [], n_examples
    while remaining > 0:
        size = replicas_per_shard(remaining, replica_size, cores)
        is_large = size > 1 and size * replica_size > _SMALL_SHARD_EXAMPLES
        if is_large and remaining <= 0.75 * cores * size * replica_size:
            size //= 2
        examples_per_shard = size * replica_size
        count = remaining // (cores * examples_per_shard) * cores or math.ceil(
            remaining / examples_per_shard
        )
        plan.append((size, count))
        remaining -= count * examples_per_shard
    return plan


def assign_shards(
    examples: DataFrame,
    key_cols: Sequence[str],
    replica_size: int,
    plan: Sequence[tuple[int, int]],
) -> DataFrame:
    """Shuffle examples and add ``shard`` and ``part`` (the index of the shard's first replica)."""
    shard, part, start = F.lit(0), F.lit(0), 0
    for size, count in plan:
        examples_per_shard = size * replica_size
        offset = F.expr(
            f"least(greatest(position - {start}, 0) DIV {examples_per_shard}, {count})"
        )
        shard = shard + offset
        part = part + offset * size
        start = start + count * examples_per_shard
    return shuffle_rows(examples, key_cols, None).withColumns(
        {"shard": shard.cast("int"), "part": part}
    )


def assign_parts(
    examples: DataFrame,
    key_cols: Sequence[str],
    examples_per_part: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Shuffle the examples within each group and assign each a ``part`` based on its position."""
    shuffled_df = shuffle_rows(examples, key_cols, None, group_cols)
    return shuffled_df.withColumn(
        "part", F.expr(f"int(position DIV {examples_per_part})")
    )


def pack_parts(assigned_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Group by ``key_cols`` and pack each group's examples into one row of serialized arrays."""

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        folds = table["fold"] if "fold" in table.column_names else np.zeros(len(table))
        arrays = {
            "series": unpack_series(table["series_text"])[0],
            "labels": np.asarray(table["label"], np.int32),
            "folds": np.asarray(folds, np.int32),
        }
        packed = {name: [array.tobytes()] for name, array in arrays.items()}
        return pa.table({key: table[key][:1] for key in key_cols} | packed)

    schema = (
        f"{assigned_df.select(*key_cols).schema.toNullable().toDDL()}, {_PACKED_SCHEMA}"
    )
    return assigned_df.groupBy(*key_cols).applyInArrow(pack_group, schema)


def unpack_replicas(part: pa.StructScalar, size: int) -> list[Replica]:
    """Deserialize a row from `pack_parts` and split its examples into replicas."""
    series, *int_buffers = (part[name].as_buffer() for name in Replica._fields)
    labels, folds = (np.frombuffer(buffer, np.int32) for buffer in int_buffers)
    examples = Replica(np.frombuffer(series).reshape(len(labels), -1), labels, folds)
    return [
        examples.where(slice(start, start + size))
        for start in range(0, len(labels), size)
    ]


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    """Iterate over the rows in a task's Arrow record batches."""
    return (row for batch in batches for row in batch.to_struct_array())


@dataclass(frozen=True)
class Shards:
    """Examples checkpointed with one shard per partition, so executor loss reruns only one task.

    The ``fingerprint`` changes if any example changes, but is independent of row order.
    """

    rows: DataFrame
    count: int
    replica_size: int
    n_examples: int
    fingerprint: str

    @classmethod
    def deal(
        cls,
        examples: DataFrame,
        key_cols: Sequence[str],
        replica_size: int = Settings.replica_size,
        cores: int | None = None,
    ) -> "Shards":
        """Shuffle examples with ``label``, ``series_text`` and an optional ``fold`` into shards.

        Rows are ordered by a hash of ``key_cols``, which must form a unique key, so each replica is
        a representative sample even if the input is sorted by class or skewed toward one source.
        """
        cores = cores or examples.sparkSession.sparkContext.defaultParallelism
        fold_expr = "fold" if "fold" in examples.columns else "0 AS fold"
        with cached(
            examples.selectExpr(*key_cols, "label", fold_expr, "series_text")
        ) as df:
            n_examples, digest = df.selectExpr(
                "count(*)", "bit_xor(xxhash64(*))"
            ).first()
            plan = plan_shards(n_examples, replica_size, cores)
            count = sum(n_shards for _, n_shards in plan)
            assigned_df = assign_shards(df, key_cols, replica_size, plan)
            partitioned_df = assigned_df.repartitionById(count or 1, "shard")
            packed_df = truncate_lineage(pack_parts(partitioned_df, ["shard", "part"]))
        return cls(packed_df, count, replica_size, n_examples, f"{n_examples}:{digest}")

    def require_examples(self, purpose: str) -> None:
        """Raise `NoExamples` if there are no examples."""
        if not self.n_examples:
            raise NoExamples(f"there are no examples for {purpose}")

    def total(
        self, map_fn: Callable[[list[Replica]], Sequence[Sequence[np.ndarray]]]
    ) -> list[np.ndarray]:
        """Compute several sums in one pass. ``map_fn`` returns one vector per replica for each sum.

        Spark reduces each sum to at most `FAN_IN` partial sums before collecting to the driver,
        regardless of the shard count. Returns an empty list if there are no examples.
        """
        if not self.n_examples:
            return []
        replica_size = self.replica_size

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in iter_rows(batches):
                vectors_by_item = map_fn(unpack_replicas(shard, replica_size))
                sums = [sum_pairwise(enumerate(vectors)) for vectors in vectors_by_item]
                parts = [shard["part"].as_py()] * len(sums)
                yield pa.record_batch(
                    {"item": range(len(sums)), "part": parts, "vector": sums}
                )

        partials_df = self.rows.mapInArrow(compute_partial_sums, _VECTOR_SCHEMA)
        if self.count > FAN_IN:
            n_replicas = math.ceil(self.n_examples / replica_size)
            partials_df = tree_reduce_parts(
                partials_df, ["item"], n_replicas, down_to=FAN_IN
            )
        partials = partials_df.toArrow()
        items = sorted(partials["item"].unique().to_pylist())
        return [
            sum_parts(partials.filter(pc.equal(partials["item"], item)))
            for item in items
        ]

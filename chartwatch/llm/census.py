"""Find duplicate keys in a corpus, shuffling only a few bytes per key.

The corpus is hash-partitioned into blocks of bounded size. Each block pre-aggregates to one record
per key and shuffles the records as packed arrays, so even a key found in every document costs one
record per block. Blocks receive corpus-wide aggregates for their duplicate keys only.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from chartwatch.llm.arrays import run_start_mask
from chartwatch.session import get_shuffle_partitions

SHUFFLE_SCHEMA = "block INT, records BINARY"

_ROW_OVERHEAD = 64
_LEAST_BLOCK_BYTES = 8 << 20
_MOST_BLOCK_BYTES = 128 << 20
_MIN_BYTES_PER_TASK = 1 << 17
_BLOCKS_PER_REDUCER = 2
_MIN_COMPRESSION_BYTES = 512
# Beyond this many partitions, shuffle bookkeeping outweighs the work, so groups share tasks.
_MAX_TASKS = 20_000


def task_count(df: DataFrame, n_groups: int) -> int:
    """Return the task count for equal-sized groups: one each, capped to limit shuffle width."""
    return min(n_groups, max(get_shuffle_partitions(df.sparkSession), _MAX_TASKS))


def group_round_robin(df: DataFrame, group_col: str, n_groups: int) -> GroupedData:
    """Group by a zero-based id column, assigning groups to tasks round-robin instead of by hash."""
    return df.repartitionById(task_count(df, n_groups), group_col).groupBy(group_col)


@dataclass(frozen=True)
class Blocks:
    """Rows of ``doc_id, text`` with a hash-assigned ``block`` id."""

    rows: DataFrame
    count: int
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int | None = None) -> "Blocks":
        """Hash-partition documents into blocks. All passes in one query reuse a single shuffle.

        By default, block size grows with the square root of the corpus size to avoid tiny payloads.
        """
        row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_OVERHEAD
        n_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 0
        default_bytes = min(
            max(16 * math.isqrt(n_bytes), _LEAST_BLOCK_BYTES), _MOST_BLOCK_BYTES
        )
        min_blocks = math.ceil(n_bytes / (block_bytes or default_bytes))
        parallelism = min(
            n_bytes // _MIN_BYTES_PER_TASK + 1,
            get_shuffle_partitions(docs.sparkSession),
        )
        n_blocks = max(min_blocks, parallelism)
        block = (
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
            .cast("int")
            .alias("block")
        )
        return cls(
            docs.select(F.col("doc_id").cast("long"), "text", block), n_blocks, n_bytes
        )

    def apply(
        self, func: Callable, schema: str, messages_df: DataFrame | None = None
    ) -> DataFrame:
        """Call ``func`` with each block's rows and its rows of ``messages_df`` (None if omitted)."""
        grouped = group_round_robin(self.rows, "block", self.count)
        if messages_df is None:
            return grouped.applyInArrow(lambda rows: func(rows, None), schema)
        renamed_df = messages_df.withColumnRenamed("block", "to")
        cogrouped = grouped.cogroup(group_round_robin(renamed_df, "to", self.count))
        return cogrouped.applyInArrow(
            lambda rows, messages: func(rows, messages), schema
        )


class KeyedAggregator:
    """Aggregates by 64-bit ``key``: a count ``n``, plus fields given as (NumPy dtype, ufunc)."""

    def __init__(self, **fields: tuple[str, np.ufunc]):
        dtypes = {name: dtype for name, (dtype, _) in fields.items()}
        self._record = np.dtype([("key", "<u8"), ("n", "u1"), *dtypes.items()])
        self._reductions = {name: reduction for name, (_, reduction) in fields.items()}

    def take(
        self,
        blocks: Blocks,
        extract_keys: Callable,
        messages_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return aggregates of each block's duplicate keys as `SHUFFLE_SCHEMA` rows for `read`.

        ``extract_keys`` is called as in `Blocks.apply`, and returns the keys and fields as arrays.
        """
        n_reducers = math.ceil(blocks.count / _BLOCKS_PER_REDUCER)

        def pre_aggregate(rows: pa.Table, messages: pa.Table | None) -> pa.Table:
            columns = extract_keys(rows, messages)
            records, _ = self._reduce(
                columns | {"n": np.ones(len(columns["key"]), np.uint8)}
            )
            packed = pack_records(records, records["key"] % n_reducers).rename_columns(
                ["tally", "records"]
            )
            return packed.append_column(
                "sender", pa.repeat(rows["block"][0], len(packed))
            )

        def merge_partials(packed: pa.Table) -> pa.Table:
            partials = [
                deserialize_records(payload, self._record)
                for payload in packed["records"]
            ]
            source_blocks = (
                packed["sender"]
                .to_numpy()
                .repeat([len(records) for records in partials])
            )
            aggregates, inverse = self._reduce(np.concatenate(partials))
            duplicates = np.flatnonzero(aggregates["n"][inverse] > 1)
            return pack_records(
                aggregates.take(inverse[duplicates]), source_blocks[duplicates]
            )

        partials_df = blocks.apply(
            pre_aggregate, "tally INT, records BINARY, sender INT", messages_df
        )
        merged_df = group_round_robin(partials_df, "tally", n_reducers).applyInArrow(
            merge_partials, SHUFFLE_SCHEMA
        )
        # Repartition here so all downstream passes reuse this shuffle and the work before it.
        return merged_df.repartitionById(task_count(merged_df, blocks.count), "block")

    def read(self, messages: pa.Table) -> np.ndarray:
        """Deserialize a block's messages into records sorted by key."""
        records = unpack_records(messages, self._record)
        return records.take(np.argsort(records["key"]))

    def _reduce(self, columns: Mapping | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return one record per key, with counts capped at 2, and each input row's record index."""
        order = np.argsort(columns["key"])
        keys = columns["key"][order]
        is_start = run_start_mask(keys)
        starts = np.flatnonzero(is_start)
        aggregates = np.empty(len(starts), self._record)
        aggregates["key"] = keys[starts]
        aggregates["n"] = np.minimum(
            np.add.reduceat(columns["n"][order], starts, dtype=np.int64), 2
        )
        for name, reduction in self._reductions.items():
            aggregates[name] = reduction.reduceat(columns[name][order], starts)
        inverse = np.empty(len(order), np.int64)
        inverse[order] = np.cumsum(is_start) - 1
        return aggregates, inverse


def pack_records(records: np.ndarray, block_ids: np.ndarray) -> pa.Table:
    """Serialize records into one `SHUFFLE_SCHEMA` row per destination block."""
    payloads = dict(_serialize_by_block(records, block_ids))
    destinations = pa.array(payloads.keys(), pa.int32())
    return pa.table(
        {"block": destinations, "records": pa.array(payloads.values(), pa.binary())}
    )


def unpack_records(messages: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize all records from a table of `SHUFFLE_SCHEMA` rows."""
    buffers = (
        deserialize_records(payload, dtype).tobytes() for payload in messages["records"]
    )
    return np.frombuffer(b"".join(buffers), dtype)


def serialize_records(records: np.ndarray) -> bytes:
    """Serialize records with a 4-byte header: their original size if compressed, otherwise 0.

    Records are transposed into byte planes for compression, as these compress better than rows.
    """
    if records.nbytes < _MIN_COMPRESSION_BYTES:
        return bytes(4) + records.tobytes()
    planes = np.frombuffer(records.tobytes(), np.uint8).reshape(-1, records.itemsize).T
    return planes.size.to_bytes(4) + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def deserialize_records(payload: pa.BinaryScalar, dtype: np.dtype) -> np.ndarray:
    """Deserialize a payload written by `serialize_records`."""
    data = payload.as_py()
    if not (size := int.from_bytes(data[:4])):
        return np.frombuffer(data, dtype, offset=4)
    planes = np.frombuffer(pa.decompress(data[4:], size, "zstd"), np.uint8)
    return np.frombuffer(planes.reshape(dtype.itemsize, -1).T.tobytes(), dtype)


def _serialize_by_block(
    records: np.ndarray, block_ids: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    order = np.argsort(block_ids)
    block_ids = block_ids[order]
    records = records.take(order)
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(block_ids)), len(block_ids)]
    ):
        yield int(block_ids[start]), serialize_records(records[start:end])

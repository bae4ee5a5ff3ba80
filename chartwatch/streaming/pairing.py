"""Join each series to its label, regardless of arrival order or delay.

A stream-stream join without a watermark would keep every file in state indefinitely. Here a file is
buffered only until it is matched, and each batch looks up only the pending files for its own keys.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwatch.operators.examples import EXAMPLE_KEY, flag_in_range
from chartwatch.session import cached
from chartwatch.sources.commits import DELETED_COLUMN, N_BUCKETS, KeyedTable
from chartwatch.streaming.job import MicroBatch

# Files with nearby numbers tend to arrive together, so colocate them in the state table.
_FILE_BLOCK_EXPR = "xxhash64(dataset_id, split, shiftright(file_no, 12)) AS stretch"


def pair_arrivals(
    arrivals: DataFrame,
    ranges: DataFrame,
    folder: str,
    write_pairs: Callable[[DataFrame, str], None],
) -> Callable[[MicroBatch], None]:
    """Return a batch handler that pairs ``arrivals``, treating rows with no ``label`` as series.

    ``write_pairs`` receives one row per in-range example with a file in the batch, plus the batch
    token. Each row has the available columns from both files. ``is_whole`` indicates that both
    files are present, and ``has_landed`` that the series arrived in this batch.
    """
    key_cols = "stretch", *EXAMPLE_KEY
    value_cols = [name for name in arrivals.columns if name not in key_cols]
    schema = arrivals.selectExpr("*", _FILE_BLOCK_EXPR).schema.toNullable().toDDL()
    pending_table = KeyedTable(
        arrivals.sparkSession, f"{folder}/waiting", schema, key_cols, N_BUCKETS
    )

    def process_batch(batch: MicroBatch) -> None:
        if pending_table.has(batch.token):
            return
        in_range = flag_in_range(batch.rows, ranges).where("in_range")
        with cached(
            in_range.selectExpr(*arrivals.columns, _FILE_BLOCK_EXPR, "true AS is_new")
        ) as new_df:
            pending_df = pending_table.matching(new_df.select(*key_cols)).selectExpr(
                "*", "false AS is_new"
            )
            merged = (
                new_df.unionByName(pending_df)
                .groupBy(*key_cols)
                .agg(
                    *(F.max(name).alias(name) for name in value_cols),
                    F.expr("count(label) BETWEEN 1 AND count(*) - 1 AS is_whole"),
                    F.expr("bool_or(is_new AND label IS NULL) AS has_landed"),
                    F.expr("bool_or(NOT is_new) AS has_waited"),
                )
            )
            with cached(merged) as pairs:
                write_pairs(pairs, batch.token)
                unmatched = pairs.where("NOT is_whole").select(*key_cols, *value_cols)
                completed = pairs.where("is_whole AND has_waited")
                tombstones = completed.selectExpr(
                    *key_cols, f"true AS {DELETED_COLUMN}"
                )
                pending_table.write(
                    unmatched.unionByName(tombstones, allowMissingColumns=True),
                    batch.token,
                )

    return process_batch

"""Flag late messages, whose event time lags behind that of earlier offsets in their partition.

Each partition's offsets are grouped into blocks (the ``stretch`` column). The state holds every
message's offset and event time by block, plus each block's maximum event time. A batch reprocesses
only the blocks it adds to and later blocks whose preceding maximum changes. This supports
out-of-order offsets and spreads a hot partition across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwatch.operators.messages import MESSAGE_KEY
from chartwatch.session import cached
from chartwatch.sources.commits import N_BUCKETS, KeyedTable
from chartwatch.streaming.job import MicroBatch, StreamJob, output_path

_OFFSET_BLOCK_BITS = 14
_OFFSET_BLOCK_KEY = ["stretch", "partition_id"]
_ARRIVAL_SCHEMA = "partition_id BIGINT, msg_offset BIGINT, created_at TIMESTAMP_NTZ"
_BLOCK_MAX_TIME_SCHEMA = "partition_id BIGINT, stretch BIGINT, peak TIMESTAMP_NTZ"


def flag_late_messages(
    messages: DataFrame, folder: str, allowed_lateness_minutes: int = 10
) -> StreamJob:
    """Record messages that lag an earlier offset's event time by more than the allowed lateness.

    The output is append-only while offsets arrive in order. An out-of-order offset may also
    increase ``newest_before`` on existing rows.
    """
    spark = messages.sparkSession
    late_schema = f"{_ARRIVAL_SCHEMA}, newest_before TIMESTAMP_NTZ"
    late_table = KeyedTable(spark, output_path(folder), late_schema, MESSAGE_KEY)
    max_times = KeyedTable(
        spark, f"{folder}/peaks", _BLOCK_MAX_TIME_SCHEMA, ["partition_id", "stretch"]
    )
    seen_table = KeyedTable(
        spark,
        f"{folder}/seen",
        f"{_ARRIVAL_SCHEMA}, stretch BIGINT",
        [*_OFFSET_BLOCK_KEY, "msg_offset"],
        N_BUCKETS,
    )
    is_late = (
        f"created_at < newest_before - INTERVAL {int(allowed_lateness_minutes)} MINUTES"
    )

    def process_batch(batch: MicroBatch) -> None:
        if max_times.has(batch.token):
            return
        with cached(batch.rows) as new_df, cached(
            _find_affected_blocks(new_df, max_times.read())
        ) as blocks:
            updates = _compute_prior_max_times(
                new_df, seen_table.matching(blocks.select(*_OFFSET_BLOCK_KEY)), blocks
            )
            late_table.write(updates.where(is_late), batch.token)
            seen_table.write(new_df.distinct(), batch.token)
            max_times.write(blocks.select(*_OFFSET_BLOCK_KEY, "peak"), batch.token)

    block_expr = f"shiftright(msg_offset, {_OFFSET_BLOCK_BITS}) AS stretch"
    arrivals = messages.selectExpr(*MESSAGE_KEY, "created_at", block_expr)
    return StreamJob(arrivals, process_batch, late_table.read, folder)


def _find_affected_blocks(new_df: DataFrame, max_times: DataFrame) -> DataFrame:
    """Return the blocks that have new messages or whose preceding maximum event time changed.

    ``peak`` is the block's own maximum. ``carried`` is the maximum over preceding blocks, and
    ``once_carried`` is its value before this batch.
    """
    times = new_df.selectExpr(*_OFFSET_BLOCK_KEY, "created_at AS new").unionByName(
        max_times.selectExpr(*_OFFSET_BLOCK_KEY, "peak AS old"),
        allowMissingColumns=True,
    )
    blocks = times.groupBy(*_OFFSET_BLOCK_KEY).agg(
        F.max("new").alias("new"), F.max("old").alias("old")
    )
    preceding_window = """OVER (PARTITION BY partition_id ORDER BY stretch
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return blocks.selectExpr(
        "*",
        "greatest(new, old) AS peak",
        f"max(greatest(new, old)) {preceding_window} AS carried",
        f"max(old) {preceding_window} AS once_carried",
    ).where("new IS NOT NULL OR carried IS DISTINCT FROM once_carried")


def _compute_prior_max_times(
    new_df: DataFrame, seen_df: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Return ``newest_before`` for new messages and for existing ones whose value changed."""
    existing_df = seen_df.selectExpr("*", "false AS is_new")
    combined = new_df.selectExpr("*", "true AS is_new").unionByName(existing_df)
    messages = combined.groupBy(new_df.columns).agg(F.max("is_new").alias("is_new"))
    running_window = "OVER (PARTITION BY stretch, partition_id ORDER BY msg_offset)"
    with_max_times = messages.join(blocks, _OFFSET_BLOCK_KEY).selectExpr(
        "*",
        f"greatest(carried, max(created_at) {running_window}) AS newest_before",
        f"greatest(once_carried, max(IF(is_new, NULL, created_at)) {running_window}) AS once_newest",
    )
    changed = with_max_times.where("is_new OR newest_before != once_newest")
    return changed.select(*MESSAGE_KEY, "created_at", "newest_before")

"""Shared streaming job infrastructure: directory layout, startup and idempotent micro-batches."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chartwatch.sources.commits import AppendTable, KeyedTable
from chartwatch.sources.topics import Topic

# Without a watermark, state outgrows the heap, so default to RocksDB to keep it on disk.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Jobs started from different threads must not see each other's temporary session config.
_QUERY_START_LOCK = Lock()


class MicroBatch(NamedTuple):
    """A micro-batch. A retry after a failure has the same rows and idempotency ``token``."""

    rows: DataFrame
    number: int
    token: str


def checkpoint_path(folder: str) -> str:
    """Return the checkpoint location, which stores the job's progress and Spark state."""
    return f"{folder}/checkpoint"


def output_path(folder: str) -> str:
    """Return the path of the job's output table."""
    return f"{folder}/table"


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch handler and a reader for its current output."""

    stream: DataFrame
    handle: Callable[[MicroBatch], None]
    read: Callable[[], DataFrame]
    folder: str
    output_mode: str = "append"

    @classmethod
    def appending(cls, stream: DataFrame, folder: str) -> "StreamJob":
        """Create a job that appends each row to its output table exactly once."""
        table = AppendTable(
            stream.sparkSession, output_path(folder), stream.schema.toDDL()
        )
        return cls(stream, _make_batch_writer(table), table.read, folder)

    @classmethod
    def upserting(
        cls, stream: DataFrame, key_cols: Sequence[str], folder: str
    ) -> "StreamJob":
        """Create a job that upserts the latest aggregate for each key into its output table."""
        table = KeyedTable(
            stream.sparkSession, output_path(folder), stream.schema.toDDL(), key_cols
        )
        return cls(stream, _make_batch_writer(table), table.read, folder, "update")

    @classmethod
    def publishing(cls, messages: DataFrame, topic: Topic, folder: str) -> "StreamJob":
        """Create a job that publishes ``msg_key`` and ``msg_value`` to a topic."""
        return cls(
            messages,
            _make_batch_writer(topic),
            lambda: topic.read(messages.sparkSession),
            folder,
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. ``"5 seconds"``) or ``availableNow``."""
        spark = self.stream.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            self.handle(MicroBatch(batch_df, batch_id, f"{query_id}-{batch_id}"))

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )
        with _QUERY_START_LOCK, _temporary_conf_defaults(
            spark, _get_state_store_config(spark)
        ):
            return writer.trigger(**trigger).start(
                checkpointLocation=checkpoint_path(self.folder)
            )

    def drain(self, interval: str | None = None) -> DataFrame:
        """Process all input, at most one batch per ``interval``, then stop and return the output."""
        query = self.start(interval)
        try:
            if interval:
                query.processAllAvailable()
            else:
                query.awaitTermination()
        finally:
            query.stop()
        return self.read()


def _make_batch_writer(sink: AppendTable | Topic) -> Callable[[MicroBatch], None]:
    return lambda batch: sink.write(batch.rows, batch.token)


def _get_state_store_config(spark: SparkSession) -> dict[str, str]:
    """Return the state store defaults.

    Each shuffle partition opens a state store, so local mode uses one partition per core.
    """
    if not spark.sparkContext.master.startswith("local"):
        return _STATE_STORE_DEFAULTS
    n_cores = spark.sparkContext.defaultParallelism
    return _STATE_STORE_DEFAULTS | {"spark.sql.shuffle.partitions": str(n_cores)}


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys.

    A query copies the session config at startup, so the keys can be unset once it has started.
    """
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

"""Topics of keyed messages, backed by Kafka or a directory of Parquet files.

Both are read as `MESSAGE_SCHEMA` and written from string or binary ``msg_key`` and ``msg_value``.
"""

import json
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwatch.functions.messages import to_utc_ntz
from chartwatch.sources.commits import AppendTable
from chartwatch.sources.folder import Folder
from chartwatch.sources.tables import MESSAGE_SCHEMA, create_empty_df, stream_parquet

KAFKA_FORMAT = "kafka"
EARLIEST, LATEST = START_POSITIONS = ("earliest", "latest")

# About 1 GB of series data.
_BATCH_MESSAGES_PER_CORE = 2_000_000
_SKIPPED_FILES_MANIFEST = "skipped-files.json"
# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once writes. Requires Spark's Kafka connector.

    Keys are timestamps shared by many messages, so the partitioner ignores them. A backlog is
    consumed in bounded micro-batches. ``options`` are passed to the connector and override the
    defaults, e.g. credentials, ``maxOffsetsPerTrigger``, or ``minPartitions`` for a hot partition.
    """

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict, repr=False)
    may_repeat_offsets: ClassVar[bool] = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages."""
        return self._load(spark, spark.read, EARLIEST)

    def follow(
        self, spark: SparkSession, checkpoint: str, start: str = EARLIEST
    ) -> DataFrame:
        """Stream the messages. ``start`` only applies if ``checkpoint`` has no saved progress."""
        max_offsets = _BATCH_MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
        return self._load(
            spark, spark.readStream.option("maxOffsetsPerTrigger", max_offsets), start
        )

    def write(self, messages_df: DataFrame, token: str | None = None) -> None:
        """Publish the messages and block until all in-sync replicas have acknowledged them."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.partitioner.ignore.keys": "true",
        }
        records_df = messages_df.selectExpr(
            "binary(msg_key) AS key", "binary(msg_value) AS value"
        )
        records_df.write.format(KAFKA_FORMAT).options(**options | self.options).mode(
            "append"
        ).save()

    def _load(self, spark: SparkSession, reader, start: str) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": start,
            "minPartitions": str(spark.sparkContext.defaultParallelism),
        }
        records_df = (
            reader.format(KAFKA_FORMAT).options(**options | self.options).load()
        )
        return records_df.select(
            F.expr("bigint(`partition`) AS partition_id"),
            F.expr("`offset` AS msg_offset"),
            F.expr("key AS msg_key"),
            F.expr("value AS msg_value"),
            to_utc_ntz("`timestamp`").alias("created_at"),
        )


@dataclass(frozen=True)
class FolderTopic:
    """A file-backed topic, used as an archive or to pass messages between jobs without a broker.

    Each write task acts as a topic partition. Offsets increase across writes, with gaps, and writes
    with an idempotency token are exactly-once. ``options`` are passed to Spark's file source. An
    archive may contain redelivered messages; if it does not, disable ``may_repeat_offsets`` so
    that consumers need no deduplication state.
    """

    path: str
    options: dict[str, str] = field(default_factory=dict, repr=False)
    may_repeat_offsets: bool = field(default=True, repr=False)

    @property
    def name(self) -> str:
        """The topic name used in receipts and logs."""
        return self.path

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages."""
        if not Folder(spark, self.path).exists():
            return create_empty_df(spark, MESSAGE_SCHEMA)
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def follow(
        self, spark: SparkSession, checkpoint: str, start: str = EARLIEST
    ) -> DataFrame:
        """Stream the messages. ``start`` only applies if ``checkpoint`` has no saved progress."""
        if start not in START_POSITIONS:
            raise ValueError(f"start must be one of {START_POSITIONS}, not {start!r}")
        Folder(spark, self.path).create()
        checkpoint_dir = Folder(spark, checkpoint)
        if (
            start == LATEST
            and not checkpoint_dir.has("metadata")
            and not checkpoint_dir.has(_SKIPPED_FILES_MANIFEST)
        ):
            checkpoint_dir.write_text(
                _SKIPPED_FILES_MANIFEST, json.dumps(self.read(spark).inputFiles())
            )
        skipped_files = (
            json.loads(checkpoint_dir.read_text(_SKIPPED_FILES_MANIFEST))
            if checkpoint_dir.has(_SKIPPED_FILES_MANIFEST)
            else ()
        )
        return stream_parquet(
            spark, self.path, MESSAGE_SCHEMA, skipped_files, **self.options
        )

    def write(self, messages_df: DataFrame, token: str | None = None) -> None:
        """Append the messages atomically."""
        table = AppendTable(messages_df.sparkSession, self.path, MESSAGE_SCHEMA)
        base_offset = table.next_number() << _ROW_BITS
        records_df = messages_df.select(
            F.expr("bigint(spark_partition_id()) AS partition_id"),
            F.expr(
                f"{base_offset} + monotonically_increasing_id() % {1 << _ROW_BITS} AS msg_offset"
            ),
            F.expr("binary(msg_key) AS msg_key"),
            F.expr("binary(msg_value) AS msg_value"),
            to_utc_ntz("current_timestamp()").alias("created_at"),
        )
        table.write(records_df, token)


Topic = KafkaTopic | FolderTopic


def open_topic(
    servers: str | None, name: str, options: dict[str, str] | None = None
) -> Topic:
    """Return the Kafka topic ``name`` if ``servers`` is set, else a `FolderTopic` at that path."""
    options = options or {}
    return KafkaTopic(servers, name, options) if servers else FolderTopic(name, options)

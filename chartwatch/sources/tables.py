"""Schemas and readers for the Parquet tables in a data directory."""

import re
from collections.abc import Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartwatch.sources.folder import Folder

FILE_SCHEMA = (
    "dataset_id BIGINT, file_path STRING, file_text STRING, modified_at TIMESTAMP_NTZ"
)
MESSAGE_SCHEMA = (
    "partition_id BIGINT, msg_offset BIGINT, msg_key BINARY, msg_value BINARY,"
    " created_at TIMESTAMP_NTZ"
)

SCHEMAS = {
    "corpus_files": "corpus_id BIGINT, source_url STRING, block_size INT, fetched_at TIMESTAMP_NTZ",
    "corpus_lines": "corpus_id BIGINT, line_no BIGINT, line_text STRING",
    "feature_files": FILE_SCHEMA,
    "label_files": FILE_SCHEMA,
    "split_ranges": "dataset_id BIGINT, split STRING, min_index BIGINT, max_index BIGINT",
    "feed_lines": "feed_id BIGINT, line_no BIGINT, line_text STRING, queued_at TIMESTAMP_NTZ",
    "input_messages": MESSAGE_SCHEMA,
    "result_messages": MESSAGE_SCHEMA,
    "series_steps": "series_id BIGINT, step_no BIGINT, reading DOUBLE, received_at TIMESTAMP_NTZ",
    "saved_models": (
        "model_id BIGINT, saved_at TIMESTAMP_NTZ, norm_mean DOUBLE, norm_std DOUBLE,"
        " weights ARRAY<DOUBLE>"
    ),
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, value DOUBLE",
}

# Below this size, processing on a single core is faster than shuffling.
_MIN_REPARTITION_BYTES = 2 << 20

# Caps the micro-batch size for a backlog, which limits reprocessing after a failure.
BATCH_BYTES_PER_CORE = 1 << 30


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_spread(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table that is expensive to process, repartitioning if the scan has too few tasks."""
    return ensure_parallelism(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, starting from its first file."""
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_parquet(
    spark: SparkSession, path: str, schema: str, skip: Sequence[str] = (), **options
) -> DataFrame:
    """Stream all Parquet files under ``path``, passing ``options`` to the file source.

    Micro-batches are limited by bytes unless ``options`` sets a limit. Files in ``skip`` are never
    opened. Files of any age are read; by default, Spark ignores those a week older than the newest.
    """
    defaults = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
    if "maxfilespertrigger" not in map(str.lower, options):
        parallelism = spark.sparkContext.defaultParallelism
        defaults["maxBytesPerTrigger"] = BATCH_BYTES_PER_CORE * parallelism
    df = (
        spark.readStream.schema(schema)
        .options(**defaults)
        .options(**options)
        .parquet(path)
    )
    if skip:
        scheme_pattern = r"^\w+:/+"
        file_path = F.regexp_replace("_metadata.file_path", scheme_pattern, "")
        df = df.where(
            ~file_path.isin([re.sub(scheme_pattern, "", file) for file in skip])
        )
    return ensure_parallelism(df, path)


def require_input(spark: SparkSession, path: str) -> None:
    """Fail fast on a missing input path, before the job writes any output."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"input does not exist: {path}")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return create_small_df(spark, [], schema)


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid launching Python tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def ensure_parallelism(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` if ``path`` is a single large file with too few row groups.

    A scan uses at most one task per row group. Directories are never repartitioned.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    row_group_sizes = list(
        islice(Folder(df.sparkSession, path).row_group_bytes(), parallelism)
    )
    needs_repartition = (
        2 * len(row_group_sizes) < parallelism
        and sum(row_group_sizes) > _MIN_REPARTITION_BYTES
    )
    return df.repartition(parallelism) if needs_repartition else df

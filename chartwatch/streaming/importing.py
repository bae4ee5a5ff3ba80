"""Incrementally ingest examples from feature and label files that arrive in either order."""

from pyspark.sql import DataFrame, SparkSession

from chartwatch.operators.examples import (
    EXAMPLE_KEY,
    NumberedFiles,
    validate_features,
    validate_labels,
)
from chartwatch.sources.commits import AppendTable
from chartwatch.sources.tables import stream_parquet
from chartwatch.streaming.job import StreamJob, output_path
from chartwatch.streaming.pairing import pair_arrivals

_COLUMNS = (*EXAMPLE_KEY, "label", "series_text", "ready_at")
_FILE_SCHEMA = "dataset_id BIGINT, file_no BIGINT, label INT, series_text STRING, ready_at TIMESTAMP_NTZ"


def import_arriving_files(files: NumberedFiles, folder: str) -> StreamJob:
    """Append each example to a table partitioned by split as soon as both of its files arrive.

    The features and labels in ``files`` must be streaming DataFrames.
    """
    spark = files.ranges.sparkSession
    examples = AppendTable(
        spark, output_path(folder), f"{_FILE_SCHEMA}, split STRING", ["split"]
    )

    def write_examples(pairs: DataFrame, token: str) -> None:
        examples.write(pairs.where("is_whole").select(*_COLUMNS), token)

    arrivals = (
        validate_features(files.features)
        .unionByName(validate_labels(files.labels), allowMissingColumns=True)
        .where("is_valid AND split IS NOT NULL")
        .withColumnRenamed("modified_at", "ready_at")
        .select(*_COLUMNS)
    )
    process_batch = pair_arrivals(arrivals, files.ranges, folder, write_examples)
    return StreamJob(
        arrivals, process_batch, lambda: examples.read().select(*_COLUMNS), folder
    )


def read_example_stream(spark: SparkSession, folder: str, split: str) -> DataFrame:
    """Stream one split of the examples written by the import job in ``folder``."""
    path = f"{output_path(folder)}/commit=*/split={split}"
    return stream_parquet(spark, path, _FILE_SCHEMA)

"""Readers that detect the format of a job's input path and load it."""

from pyspark.sql import DataFrame, SparkSession

from chartwatch.domain import DEFAULT_BLOCK_SIZE
from chartwatch.functions.messages import local_processing_time
from chartwatch.operators.examples import NumberedFiles
from chartwatch.session import materialize
from chartwatch.sources.folder import Folder
from chartwatch.sources.numbered_files import read_file_tables, read_file_tree
from chartwatch.sources.tables import read_table, table_path
from chartwatch.sources.text_files import (
    list_corpora,
    read_corpus_folder,
    read_feed_files,
)


def open_corpora(
    spark: SparkSession, path: str, block_size: int = DEFAULT_BLOCK_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Read corpus lines and metadata from Parquet tables, or text files with ``block_size``."""
    if _has_table(spark, path, "corpus_lines"):
        return read_table(spark, path, "corpus_lines"), read_table(
            spark, path, "corpus_files"
        )
    corpora_df = list_corpora(spark, path).selectExpr(
        "corpus_id", f"{int(block_size)} AS block_size"
    )
    return read_corpus_folder(spark, path), materialize(corpora_df)


def open_numbered_files(spark: SparkSession, path: str) -> NumberedFiles:
    """Read feature and label files from Parquet tables or a directory tree of raw files."""
    if _has_table(spark, path, "feature_files"):
        return read_file_tables(spark, path)
    if _has_table(spark, path, "split_ranges"):
        return read_file_tree(spark, path, read_table(spark, path, "split_ranges"))
    return read_file_tree(spark, path)


def open_feed(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read feed lines from a Parquet table or text files.

    For text files, ``numbered`` adds the ``feed_id`` and ``line_no`` columns.
    """
    if _has_table(spark, path, "feed_lines"):
        return read_table(spark, path, "feed_lines")
    if not numbered:
        return read_feed_files(spark, path)
    lines_df = read_corpus_folder(spark, path).withColumnRenamed("corpus_id", "feed_id")
    return lines_df.withColumn("queued_at", local_processing_time())


def _has_table(spark: SparkSession, path: str, name: str) -> bool:
    return Folder(spark, table_path(path, name)).exists()

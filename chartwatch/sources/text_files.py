"""Readers and writers for text files with one series per line, where line order is significant."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwatch.functions.messages import local_processing_time
from chartwatch.operators.ordering import number_presorted_rows
from chartwatch.session import pin_partitions
from chartwatch.sources.folder import Folder
from chartwatch.sources.outputs import create_overwrite_writer
from chartwatch.sources.tables import require_input

_CORPUS_ID_PATTERNS = (r"\Acorpus_id=(-?\d+)/", r"\A(0|-?[1-9]\d*)\.txt\z")
_FILE_SPLIT_KEY = ("file", "first_byte")


def read_corpus_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the corpus files under ``path`` as ``corpus_id``, ``line_no`` and ``line_text``.

    A file named ``17.txt`` or ``corpus_id=17/...`` is corpus 17; other files use their path's hash.
    Large files are read in parallel, and line numbers do not depend on the file split boundaries.
    An initial scan counts the lines per file split, so the text is never persisted or shuffled.
    """
    lines_df = _read_file_splits(spark, path).withColumn("corpus_id", _corpus_id())
    numbered_df = number_presorted_rows(lines_df, ["corpus_id"], _FILE_SPLIT_KEY)
    return numbered_df.selectExpr(
        "corpus_id", "position AS line_no", "value AS line_text"
    )


def list_corpora(spark: SparkSession, path: str) -> DataFrame:
    """List each ``corpus_id`` that `read_corpus_folder` finds, without reading file contents."""
    require_input(spark, path)
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return (
        files_df.select(_file_name(spark, path))
        .select(_corpus_id().alias("corpus_id"))
        .distinct()
    )


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_text`` rows, with the processing time as ``queued_at``."""
    require_input(spark, path)
    lines_df = spark.read.text(path, recursiveFileLookup=True)
    return lines_df.select(
        F.col("value").alias("line_text"), local_processing_time().alias("queued_at")
    )


def write_series_text(series: DataFrame, order: Sequence[str], output: str) -> None:
    """Write serialized series to ``output/text/split=...``, overwriting any previous output.

    Range partitioning gives each task a contiguous range, so file names also sort by ``order``.
    """
    write_ordered_text(series.repartitionByRange("split", *order), order, output)


def write_ordered_text(series: DataFrame, order: Sequence[str], output: str) -> None:
    """Like `write_series_text`, for series that are already range-partitioned by ``order``."""
    sorted_df = series.sortWithinPartitions("split", *order)
    writer = create_overwrite_writer(
        sorted_df.select("split", "series_text"), output, "text"
    )
    writer.partitionBy("split").option("maxRecordsPerFile", 0).text(f"{output}/text")


def read_series_text(spark: SparkSession, output: str) -> DataFrame:
    """Read `write_series_text` output as ``split``, ``line_no`` and ``series_text``.

    Line numbers continue across the files of each split.
    """
    split = F.regexp_extract("file", "=([^/]*)/", 1)
    lines_df = _read_file_splits(spark, f"{output}/text").withColumn("split", split)
    numbered_df = number_presorted_rows(lines_df, ["split"], _FILE_SPLIT_KEY)
    return numbered_df.selectExpr(
        "split", "position AS line_no", "value AS series_text"
    )


def _read_file_splits(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their file name and file split offset.

    Lines are cast to binary for `pin_partitions` so that invalid UTF-8 is preserved.
    """
    require_input(spark, path)
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        _file_name(spark, path),
        F.expr("_metadata.file_block_start AS first_byte"),
        F.col("value").cast("binary"),
    )
    return pin_partitions(lines_df).withColumn("value", F.col("value").cast("string"))


def _file_name(spark: SparkSession, path: str) -> Column:
    return Folder(spark, path).relative("_metadata.file_path").alias("file")


def _corpus_id() -> Column:
    id_exprs = [
        f"try_cast(regexp_extract(file, r'{pattern}') AS BIGINT)"
        for pattern in _CORPUS_ID_PATTERNS
    ]
    return F.expr(f"coalesce({', '.join(id_exprs)}, xxhash64(file))")

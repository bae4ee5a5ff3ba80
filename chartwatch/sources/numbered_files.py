"""Readers for datasets of numbered feature and label files, in tables or a directory tree."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwatch.functions.messages import decode_text, to_utc_ntz
from chartwatch.operators.examples import FEATURES, LABELS, NumberedFiles, locate
from chartwatch.session import materialize
from chartwatch.sources.file_tree import read_whole_files
from chartwatch.sources.tables import read_spread, read_table, stream_table


def read_file_tables(
    spark: SparkSession, data_dir: str, spread: bool = True
) -> NumberedFiles:
    """Read the ``feature_files``, ``label_files`` and ``split_ranges`` tables from ``data_dir``.

    Disable ``spread`` to skip repartitioning if little of the feature text will be parsed.
    """
    features_df = (read_spread if spread else read_table)(
        spark, data_dir, "feature_files"
    )
    other_dfs = (
        read_table(spark, data_dir, name) for name in ("label_files", "split_ranges")
    )
    return NumberedFiles(features_df, *other_dfs)


def stream_file_tables(spark: SparkSession, data_dir: str) -> NumberedFiles:
    """Like `read_file_tables`, but read the feature and label tables as streams."""
    streams = (
        stream_table(spark, data_dir, name) for name in ("feature_files", "label_files")
    )
    return NumberedFiles(*streams, read_table(spark, data_dir, "split_ranges"))


def read_file_tree(
    spark: SparkSession, root: str, ranges_df: DataFrame | None = None
) -> NumberedFiles:
    """Read the files under ``root``, laid out as ``DATASET_ID/SPLIT/features/N.csv``.

    Files outside a numbered directory belong to dataset 0, so ``root`` may also be a single
    dataset. Without ``ranges_df``, each split ranges from 0 to its highest file number, which
    covers all its files. Empty and hidden files are included.
    """
    raw_df = read_whole_files(spark, root, skip=["split_ranges.parquet"])
    dataset_id_expr = (
        r"try_cast(regexp_extract(path, r'\A(0|-?[1-9]\d*)/') AS BIGINT) AS number"
    )
    files_df = raw_df.selectExpr("*", dataset_id_expr).select(
        F.expr("coalesce(number, 0) AS dataset_id"),
        F.expr(
            "IF(number IS NULL, path, substr(path, instr(path, '/') + 1)) AS file_path"
        ),
        decode_text("content").alias("file_text"),
        to_utc_ntz("timestamp_micros(modified_micros)").alias("modified_at"),
    )
    is_label = F.col("file_path").contains(f"{LABELS}/")
    features_df = files_df.where(~is_label)
    labels_df = files_df.where(is_label)
    if ranges_df is None:
        numbered_df = (
            locate(features_df, FEATURES)
            .union(locate(labels_df, LABELS))
            .dropna(subset="split")
        )
        bounds = F.expr("0L AS min_index"), F.expr("max(file_no) AS max_index")
        ranges_df = materialize(numbered_df.groupBy("dataset_id", "split").agg(*bounds))
    return NumberedFiles(features_df, labels_df, ranges_df)

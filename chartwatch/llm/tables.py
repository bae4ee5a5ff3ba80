"""Readers for the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from chartwatch.sources.tables import ensure_parallelism, table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table with enough partitions for map-side processing to use all cores."""
    return ensure_parallelism(
        read_corpus_table(spark, data_dir, name), table_path(data_dir, name)
    )

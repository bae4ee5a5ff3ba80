"""Writers for batch job outputs."""

from pyspark.sql import DataFrame, DataFrameWriter

from chartwatch.sources.folder import Folder


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    df.write.parquet(path)
    return _read_back(df, path)


def replace_table(
    df: DataFrame, output_dir: str, name: str, *partition_by: str
) -> DataFrame:
    """Overwrite the table at ``output_dir/name`` and return a DataFrame that reads from it."""
    create_overwrite_writer(df, output_dir, name).partitionBy(*partition_by).parquet(
        f"{output_dir}/{name}"
    )
    return _read_back(df, f"{output_dir}/{name}")


def create_overwrite_writer(
    df: DataFrame, output_dir: str, name: str
) -> DataFrameWriter:
    """Return a writer that fully overwrites ``output_dir/name``, provided this library owns it.

    The first write creates a marker file next to the directory. An existing directory without
    that marker raises `FileExistsError`.
    """
    folder = Folder(df.sparkSession, output_dir)
    marker = f"_wrote-{name}"
    if not folder.has(marker):
        if folder.has(name):
            raise FileExistsError(
                f"{output_dir}/{name} was not written by this job and stays as it is"
            )
        folder.touch(marker)
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)

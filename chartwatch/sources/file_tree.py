"""Distributed listing and whole-file reading of a directory tree."""

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession

from chartwatch.session import materialize
from chartwatch.sources.folder import Folder
from chartwatch.sources.tables import require_input, create_small_df

_ENTRY_SCHEMA = "path STRING, is_file BOOLEAN, modified_micros BIGINT"
_FILES_PER_TASK, _FILES_PER_BATCH = 20_000, 256


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and a path within it."""
    scheme, location = re.fullmatch(r"(?s)(?:(\w+):)?(.*)", uri).groups("file")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


def read_whole_files(
    spark: SparkSession, root: str, skip: Sequence[str] = ()
) -> DataFrame:
    """Read the relative ``path``, ``modified_micros`` and ``content`` of each file under ``root``.

    Spark's built-in file sources list in a single process and ignore empty and hidden files. This
    lists one directory level at a time on the executors and excludes only the paths in ``skip``.
    The tasks use PyArrow, so the tree must be on a file system that PyArrow supports.
    """
    require_input(spark, root)
    uri = Folder(spark, root).uri
    parallelism = spark.sparkContext.defaultParallelism

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_filesystem(uri)
        for directory in (path.as_py() for batch in batches for path in batch["path"]):
            entries = [
                {
                    "path": directory + entry.base_name,
                    "is_file": entry.is_file,
                    "modified_micros": (entry.mtime_ns or 0) // 1000,
                }
                for entry in fs.get_file_info(
                    FileSelector(f"{base_path}/{directory}", True)
                )
                if directory + entry.base_name not in skip
            ]
            if entries:
                yield pa.RecordBatch.from_pylist(entries)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_filesystem(uri)
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_FILES_PER_BATCH):
                contents = [
                    _read(fs, f"{base_path}/{path}")
                    for path in chunk["path"].to_pylist()
                ]
                yield chunk.append_column("content", pa.array(contents, pa.binary()))

    files_by_level = []
    dirs_df = create_small_df(spark, [("",)], "path STRING")
    n_dirs = 1
    while n_dirs:
        entries_df = materialize(
            dirs_df.repartition(min(n_dirs, parallelism)).mapInArrow(
                list_directories, _ENTRY_SCHEMA
            )
        )
        files_by_level.append(entries_df.where("is_file"))
        dirs_df = entries_df.where("NOT is_file").selectExpr("path || '/' AS path")
        n_dirs = dirs_df.count()
    files_df = reduce(DataFrame.unionByName, files_by_level)
    repartitioned_df = files_df.repartition(
        max(parallelism, files_df.count() // _FILES_PER_TASK)
    )
    return materialize(
        repartitioned_df.mapInArrow(
            read_files, f"{_ENTRY_SCHEMA}, content BINARY"
        ).drop("is_file")
    )


def _read(fs: FileSystem, path: str) -> bytes:
    with fs.open_input_file(path) as file:
        return file.read()

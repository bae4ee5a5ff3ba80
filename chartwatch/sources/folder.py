"""File system operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterator

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


class Folder:
    """A directory on any Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        self._root = self._path_class(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI of the directory."""
        return self._files.makeQualified(self._root).toString()

    def exists(self) -> bool:
        """Return whether the path, which may be a glob, matches any file or directory."""
        return bool(self._files.globStatus(self._root))

    def has(self, name: str) -> bool:
        """Return whether an entry with this exact name exists, without listing the directory."""
        return self._files.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the total size of a file or subdirectory in bytes."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def relative(self, path_col: str) -> Column:
        """Convert a column of absolute paths to paths relative to this directory."""
        depth = len([part for part in self.uri.split("/") if part])
        return F.regexp_replace(path_col, rf"\A(?:[^/]+/+){{{depth}}}", "")

    def create(self) -> None:
        """Create the directory if the path does not exist."""
        if not self.exists():
            self._files.mkdirs(self._root)

    def create_temporary(self) -> None:
        """Create a directory that is deleted on application exit. The path must not exist."""
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def names_descending(self, pattern: str) -> Iterator[str]:
        """Yield the names of entries matching a glob, in descending order."""
        for status in reversed(self._files.globStatus(self._child(pattern)) or []):
            yield status.getPath().getName()

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob, or None if none match."""
        return next(self.names_descending(pattern), None)

    def rename(self, old_name: str, new_name: str) -> None:
        """Atomically rename an entry within the directory. Never overwrites the target."""
        target = self._child(new_name)
        if self._files.exists(target) or not self._files.rename(
            self._child(old_name), target
        ):
            raise OSError(f"could not move {old_name} to {new_name} in {self.path}")

    def touch(self, name: str) -> None:
        """Create an empty marker file."""
        self._files.createNewFile(self._child(name))

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        staging_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(staging_name, name)

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def row_group_bytes(self) -> Iterator[int]:
        """Yield the uncompressed size of each row group if the path is a single Parquet file."""
        if self._files.isFile(self._root):
            reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
            for group in (
                reader.readFooter(self._files.getConf(), self._root)
                .getBlocks()
                .toArray()
            ):
                yield group.getTotalByteSize()

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

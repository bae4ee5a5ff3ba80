"""Test harness for streaming jobs."""

from pathlib import Path

from chartwatch.sources.tables import stream_table, table_path
from chartwatch.sources.topics import FolderTopic
from tests.made_up import write_tables

INPUTS = "input_messages"
RESULTS = "result_messages"
STEPS = "series_steps"


class StreamHarness:
    """Manages a source data directory and the working directory of the job that streams it."""

    def __init__(self, spark, model, root: Path):
        self.spark, self.model = spark, model
        self.data = str(root / "data")
        self.job = str(root / "job")
        self.answers = FolderTopic(str(root / "answers"))

    def arrive(self, **tables):
        write_tables(self.data, tables)

    def stream(self, table_name):
        return stream_table(self.spark, self.data, table_name)

    def topic(self, table_name):
        return FolderTopic(table_path(self.data, table_name))

    def lose_last_commit(self):
        """Simulate a crash after the last batch is written but before its checkpoint commit."""
        last_commit = max(
            Path(self.job, "checkpoint/commits").glob("[0-9]*"),
            key=lambda path: int(path.name),
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)

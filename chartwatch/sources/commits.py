"""Parquet tables with atomic commits, so that retried or interrupted writes are safe.

A commit is written to a hidden staging directory and then renamed to ``commit=<number>``. Like
Spark's streaming checkpoints, this requires atomic renames and a single writer. Writes only look
up known paths, so their cost does not depend on the length of the commit history.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwatch.sources.folder import Folder
from chartwatch.sources.tables import create_empty_df

DELETED_COLUMN = "is_deleted"
# Bucket count for keyed tables that grow with their input and serve key lookups.
N_BUCKETS = 16

_DEFINITION = "_definition.json"
_LIVE_RUNS = "_live.json"
# Maximum number of lookup values pushed down to the scan for data skipping.
_MAX_PUSHDOWN_VALUES = 1000


class AppendTable:
    """An append-only table that is also readable with ``spark.read.parquet``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = partition_by
        self.folder = Folder(spark, path)
        self._n_known = 0

    def next_number(self) -> int:
        """Return the next commit number. Commits are numbered consecutively from 0."""

        def is_unused(commit_number: int) -> bool:
            return not self.folder.has(_commit_dir_name(commit_number))

        stride = 1
        while not is_unused(self._n_known + stride - 1):
            self._n_known, stride = self._n_known + stride, 2 * stride
        search_range = range(self._n_known, self._n_known + stride - 1)
        self._n_known += bisect_left(search_range, True, key=is_unused)
        return self._n_known

    def has(self, token: str) -> bool:
        """Return whether a write with this idempotency token has been committed.

        The write first claims a commit name. A marker file inside that commit confirms the claim.
        """
        claimed_commits = self.folder.names_descending(f"_claims/{token}/commit=*")
        return any(
            self.folder.has(f"{name}/_token-{token}") for name in claimed_commits
        )

    def write(self, df: DataFrame, token: str | None = None) -> None:
        """Commit ``df`` atomically. Repeating a write with the same token adds no rows."""
        if token and self.has(token):
            # A streaming query only saves its state when the micro-batch is evaluated.
            df.write.format("noop").mode("append").save()
        else:
            self._add(df, token)

    @contextmanager
    def pending(self, df: DataFrame) -> Iterator[DataFrame]:
        """Stage ``df``, yield the staged rows, and commit them if the block succeeds."""
        with self._draft(df) as staging_dir:
            yield self.spark.read.schema(self.schema).parquet(staging_dir.path)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        if not self.next_number():
            return create_empty_df(self.spark, self.schema)
        return self._scan(self.schema, [self.folder.path]).drop("commit")

    def read_part(self, commit_number: int, partition: str = "") -> DataFrame:
        """Read one commit, or one of its partitions, without listing the rest of the table."""
        path = f"{self.folder.path}/{_commit_dir_name(commit_number)}/{partition}"
        return self._scan(self.schema, [path]).drop("commit")

    def _add(self, df: DataFrame, token: str | None) -> None:
        with self._draft(df, token):
            pass

    @contextmanager
    def _draft(self, df: DataFrame, token: str | None = None) -> Iterator[Folder]:
        staging_name = f"_drafts/{uuid.uuid4().hex}"
        staging_dir = Folder(self.spark, f"{self.folder.path}/{staging_name}")
        df.write.partitionBy(*self.partition_by).parquet(staging_dir.path)
        yield staging_dir
        commit_name = _commit_dir_name(self.next_number())
        if token:
            staging_dir.touch(f"_token-{token}")
            self.folder.touch(f"_claims/{token}/{commit_name}")
        self.folder.rename(staging_name, commit_name)

    def _scan(self, schema: str, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{schema}, commit BIGINT")
        return reader.option("basePath", self.folder.path).parquet(*paths)


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key. Writes store only changes; the latest wins.

    A row whose optional `DELETED_COLUMN` is true is a tombstone that deletes its key. Rows are
    bucketed by the first key column, and one commit's data for one bucket is a *run*. When a bucket
    exceeds ``max_runs``, its newest runs are compacted, along with older runs no larger than their
    combined size, so each row is rewritten a logarithmic number of times. The latest commit holds
    the manifest of live runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        n_buckets: int = 1,
        max_runs: int = 16,
    ):
        super().__init__(spark, path, schema, ["bucket"])
        self.key = list(key)
        self.n_buckets = n_buckets
        self.max_runs = max_runs

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open an existing table using its stored definition."""
        return cls(
            spark, path, **json.loads(Folder(spark, path).read_text(_DEFINITION))
        )

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        return _drop_tombstones(self._latest(self._live_runs()))

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys_df``, whose columns must be a prefix of the key.

        Unrelated buckets are pruned, and other keys are filtered out before deduplication.
        """
        runs = self._live_runs()
        first_key = F.col(self.key[0])
        if not runs:
            return self.read()
        lookups = (
            keys_df.select(first_key, self._bucket())
            .distinct()
            .take(_MAX_PUSHDOWN_VALUES + 1)
        )
        if len(lookups) > _MAX_PUSHDOWN_VALUES:
            return _drop_tombstones(self._latest(runs, keys_df))
        matched_buckets = runs.keys() & {f"bucket={bucket}" for _, bucket in lookups}
        latest_df = self._latest(
            {bucket: runs[bucket] for bucket in matched_buckets}, keys_df
        )
        return _drop_tombstones(latest_df).where(
            first_key.isin([value for value, _ in lookups])
        )

    def compact(self) -> None:
        """Compact each bucket into a single run so that reads need no shuffle."""
        self._merge(
            {
                bucket: runs
                for bucket, runs in self._live_runs().items()
                if len(runs) > 1
            }
        )

    def _add(self, df: DataFrame, token: str | None) -> None:
        """Apply deletes, then upserts. ``df`` must contain at most one upsert per key."""
        definition = {
            "schema": self.schema,
            "key": self.key,
            "n_buckets": self.n_buckets,
        }
        if not self.folder.has(_DEFINITION):
            self.folder.write_text(_DEFINITION, json.dumps(definition))
        live_runs = self._add_runs(df, self._live_runs(), token).items()
        self._merge(
            {
                bucket: _select_runs_to_compact(runs)
                for bucket, runs in live_runs
                if len(runs) > self.max_runs
            }
        )

    def _merge(self, runs_to_merge: dict[str, list]) -> None:
        """Merge the given newest runs into one per bucket. Keep tombstones if older runs remain."""
        if runs_to_merge:
            live_runs = self._live_runs()
            retained_runs = live_runs | {
                bucket: live_runs[bucket][: -len(runs)]
                for bucket, runs in runs_to_merge.items()
            }
            fully_merged_buckets = [
                int(bucket.removeprefix("bucket="))
                for bucket in runs_to_merge
                if not retained_runs[bucket]
            ]
            is_obsolete_tombstone = F.expr(
                f"{DELETED_COLUMN} IS TRUE"
            ) & self._bucket().isin(fully_merged_buckets)
            self._add_runs(
                self._latest(runs_to_merge).where(~is_obsolete_tombstone), retained_runs
            )

    def _add_runs(
        self, df: DataFrame, live_runs: dict[str, list], token: str | None = None
    ) -> dict:
        bucketed_df = df.withColumn("bucket", self._bucket())
        if self.n_buckets > 1:
            bucketed_df = bucketed_df.hint("rebalance", "bucket")
            bucketed_df = bucketed_df.sortWithinPartitions("bucket", *self.key)
        with self._draft(bucketed_df, token) as staging_dir:
            for bucket in staging_dir.names_descending("bucket=*"):
                live_runs.setdefault(bucket, []).append(
                    [self.next_number(), staging_dir.size(bucket)]
                )
            staging_dir.write_text(_LIVE_RUNS, json.dumps(live_runs))
        return live_runs

    def _bucket(self) -> Column:
        return F.pmod(
            F.xxhash64(F.col(self.key[0]).cast("string")), F.lit(self.n_buckets)
        )

    def _live_runs(self) -> dict[str, list]:
        """Return each bucket's live runs as ``[commit number, size in bytes]``, oldest first."""
        n_commits = self.next_number()
        if not n_commits:
            return {}
        return json.loads(
            self.folder.read_text(f"{_commit_dir_name(n_commits - 1)}/{_LIVE_RUNS}")
        )

    def _latest(
        self, runs: dict[str, list], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest change per key in ``runs``, optionally restricted to ``keys_df``."""
        schema = f"{self.schema}, {DELETED_COLUMN} BOOLEAN"
        root = self.folder.path
        paths = [
            f"{root}/{_commit_dir_name(n)}/{bucket}"
            for bucket, bucket_runs in runs.items()
            for n, _ in bucket_runs
        ]
        if not paths:
            return create_empty_df(self.spark, schema)
        df = self._scan(schema, paths)
        if keys_df is not None:
            df = df.join(keys_df, keys_df.columns, "left_semi").select(df.columns)
        if max(map(len, runs.values())) > 1:
            window = f"PARTITION BY {', '.join(self.key)} ORDER BY commit DESC, {DELETED_COLUMN}"
            df = df.withColumn("_age", F.expr(f"row_number() OVER ({window})")).where(
                "_age = 1"
            )
        return df.drop("commit", "bucket", "_age")


def _commit_dir_name(commit_number: int) -> str:
    return f"commit={commit_number:010d}"


def _drop_tombstones(changes_df: DataFrame) -> DataFrame:
    return changes_df.where(f"{DELETED_COLUMN} IS NOT TRUE").drop(DELETED_COLUMN)


def _select_runs_to_compact(runs: list) -> list:
    """Select the last two runs, adding older ones while each is no larger than the total so far."""
    start = len(runs) - 2
    while start and runs[start - 1][1] <= sum(size for _, size in runs[start:]):
        start -= 1
    return runs[start:]

"""Maintain a table of labelled series from the latest fetch of each source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwatch.operators.corpus import validate_lines
from chartwatch.operators.lookup import lookup_join
from chartwatch.session import materialize
from chartwatch.sources.commits import DELETED_COLUMN, N_BUCKETS, KeyedTable

_KEY = ("source_url", "line_no")
_SCHEMA = (
    "source_url STRING, line_no BIGINT, corpus_id BIGINT, label INT, series_text STRING,"
    " fetched_at TIMESTAMP_NTZ"
)


class LatestSeries:
    """Table of the latest series, keyed by source URL and line number.

    Each source also has a marker row with a null line number that identifies its current fetch. The
    marker is committed with the lines and records the fetch even if none of them was accepted. The
    table is bucketed by source, so a load reads only the buckets of its incoming sources.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _SCHEMA, _KEY, N_BUCKETS)

    def read(self) -> DataFrame:
        """Return the accepted lines of each source's latest corpus."""
        return self.table.read().where("line_no IS NOT NULL").drop("fetched_at")

    def merge(self, lines: DataFrame, corpora: DataFrame) -> None:
        """Merge one load of ``corpora`` in a single commit.

        Only a fetch newer than the stored one replaces a source's rows, so loads are idempotent,
        may arrive out of order, and can be retried after a failure.
        """
        stored = self.table.matching(corpora.select("source_url"))
        current_fetches = stored.where("line_no IS NULL").selectExpr(
            "source_url", "struct(fetched_at, corpus_id) AS present"
        )
        latest = F.expr("max(struct(fetched_at, corpus_id, block_size)) AS latest")
        incoming_fetches = (
            corpora.groupBy("source_url").agg(latest).select("source_url", "latest.*")
        )
        is_newer = "present IS NULL OR present < struct(fetched_at, corpus_id)"
        newer_fetches = materialize(
            incoming_fetches.join(current_fetches, "source_url", "left")
            .where(is_newer)
            .drop("present")
        )

        sources = newer_fetches.select("source_url", "corpus_id")
        existing_keys = stored.where("line_no IS NOT NULL").select(*_KEY)
        stale_keys = lookup_join(
            existing_keys, sources, ["source_url"], "line_no"
        ).dropna(subset="corpus_id")
        new_lines = lookup_join(lines, sources, ["corpus_id"], "line_no").dropna(
            subset="source_url"
        )
        accepted = validate_lines(new_lines, newer_fetches).where(
            "verdict = 'accepted'"
        )
        changes = (
            accepted.select(*_KEY, "corpus_id", "label", "series_text")
            .unionByName(newer_fetches.drop("block_size"), allowMissingColumns=True)
            .unionByName(
                stale_keys.selectExpr(*_KEY, f"true AS {DELETED_COLUMN}"),
                allowMissingColumns=True,
            )
        )
        self.table.write(changes)

    def backfill(self, lines: DataFrame, corpora: DataFrame, n_loads: int) -> None:
        """Merge an archive in equal-width fetch time intervals, so a failure loses only one interval's work."""
        epoch_seconds = "double(CAST(fetched_at - TIMESTAMP_NTZ'1970-01-01' AS BIGINT))"
        min_ts, max_ts = corpora.selectExpr(
            f"min({epoch_seconds})", f"max({epoch_seconds})"
        ).first()
        if min_ts is None:
            return
        time_bucket = F.expr(
            f"width_bucket({epoch_seconds}, {min_ts}D, {max_ts + 1}D, {n_loads})"
        )
        for load_no in range(1, n_loads + 1):
            self.merge(lines, corpora.where(time_bucket == load_no))

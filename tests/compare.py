"""Test helpers for order-independent result comparison and query plan inspection."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def execute(data_dir: str, statement: str):
    """Run a SQL statement in DuckDB, with the tables in ``data_dir`` registered as views."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return conn.execute(statement)


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return execute(data_dir, statement).fetchall()


def sorted_rows(rows) -> list[tuple]:
    def sort_key(row):
        return [
            (v is None, float(f"{v:.6g}") if isinstance(v, float) else v) for v in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def assert_same_rows(actual, expected) -> None:
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, 1e-9, 1e-11) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert (
                list(actual_row) == approx_row
            ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    cursor = execute(data_dir, statement)
    columns = [(name, str(dtype)) for name, dtype, *_ in cursor.description]
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype in columns
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
    assert_same_rows(df, cursor.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def find_plan_nodes(plan, prefix: str) -> list:
    """Return the nodes of an executed physical plan whose names start with ``prefix``."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return find_plan_nodes(plan.executedPlan(), prefix)
    if plan.nodeName().endswith("QueryStage"):
        return find_plan_nodes(plan.plan(), prefix)
    children = (plan.children().apply(i) for i in range(plan.children().size()))
    return [plan] * plan.nodeName().startswith(prefix) + [
        n for c in children for n in find_plan_nodes(c, prefix)
    ]


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of rows read by its Parquet scans."""
    df.collect()
    scans = find_plan_nodes(df._jdf.queryExecution().executedPlan(), "Scan parquet")
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)

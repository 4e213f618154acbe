"""Helpers for comparing results as multisets of rows, between DataFrames or against DuckDB."""

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from feedlake.sources.tables import TABLE_SCHEMAS

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "INTEGER[]": "array<int>"}


def _comparable(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.10g}")
    return tuple(value) if isinstance(value, list) else value


def row_multiset(rows) -> Counter:
    """Return the rows of a DataFrame or list as an unordered multiset."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_comparable, row)) for row in rows)


def assert_same_rows(actual, expected) -> None:
    actual_counts = row_multiset(actual)
    expected_counts = row_multiset(expected)
    extra = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not extra and not missing, (
        f"{extra.total()} surplus rows, such as {list(extra)[:3]};"
        f" {missing.total()} missing rows, such as {list(missing)[:3]}"
    )


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def sql_rows(sql: str, data_dir) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir) -> int:
    """Assert that `df` matches the DuckDB query's schema and rows, and return the row count."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
        expected_rows = expected.fetchall()
    assert_same_rows(df, expected_rows)
    return len(expected_rows)


def _executed_plan(df: DataFrame):
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan()


def final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    return _executed_plan(df).toString().split("== Initial Plan ==")[0]


def shuffle_sizes(df: DataFrame) -> list[list[int]]:
    """Run the query and return the partition sizes in bytes for each shuffle."""
    sizes = []
    stack = [_executed_plan(df).executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "ShuffleQueryStage":
            sizes.append(list(node.mapStats().get().bytesByPartitionId()))
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += map(node.children().apply, range(node.children().size()))
    return sizes

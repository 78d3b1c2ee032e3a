"""Collect Spark results and compare them against the reference SQL statements."""

from collections import Counter
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laketrail.plans.sql import load_statements
from laketrail.sources.schemas import INPUT_TABLES

STATEMENTS = load_statements()


def run_concurrently(function: Callable, arguments: Iterable) -> dict[Any, Future]:
    """Return a completed future per argument. Running small Spark jobs serially wastes cores."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {argument: pool.submit(function, argument) for argument in arguments}


def run_sql(sql: str, folder: Path) -> pa.Table:
    """Run a DuckDB query against the input tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = folder / f"{name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def run_named_sql(name: str, folder: Path) -> list[dict]:
    """Run a named SQL statement and return its rows."""
    return run_sql(STATEMENTS[name], folder).to_pylist()


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def tuples(df: DataFrame) -> Counter:
    """Collect a DataFrame's rows as a multiset of tuples."""
    return multiset(records(df))


def assert_same_rows(df: DataFrame, expected: pa.Table) -> int:
    """Assert equal columns and rows (any row order, counting duplicates). Return the row count."""
    assert df.columns == expected.column_names
    actual_rows = tuples(df)
    expected_rows = multiset(expected.to_pylist())
    assert (
        (actual_rows - expected_rows).most_common(3)
        == (expected_rows - actual_rows).most_common(3)
        == []
    )
    return expected.num_rows


def assert_matches_sql(df: DataFrame, name: str, folder: Path) -> int:
    """Assert that ``df`` matches the result of a named SQL statement. Return the row count."""
    return assert_same_rows(df, run_sql(STATEMENTS[name], folder))


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> dict:
    """Apply a column function to each text and return a mapping of inputs to outputs."""
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(
        tuples(df.select("text", function(F.col("text")).alias("value"))).keys()
    )


def multiset(rows: list[dict]) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats to nine decimal places."""
    return Counter(_to_hashable(row) for row in rows)


def _to_hashable(value):
    if isinstance(value, dict):
        return _to_hashable(list(value.values()))
    if isinstance(value, list):
        return tuple(_to_hashable(item) for item in value)
    return round(value, 9) if isinstance(value, float) else value

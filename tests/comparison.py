"""Helpers for comparing a query's result with that of its equivalent SQL."""

import math
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from poolgauge.plans import Query, get_equivalent_sql
from poolgauge.session import run_concurrently


def assert_query_matches_its_sql(
    spark: SparkSession, query: Query, *data_dirs: str
) -> None:
    """Assert that `query` matches its SQL on each data directory, running concurrently to save time."""

    def compare(data_dir: str) -> None:
        assert_matches_sql(query(spark, data_dir), get_equivalent_sql(query), data_dir)

    run_concurrently(spark, *(partial(compare, data_dir) for data_dir in data_dirs))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB, with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert equal columns, types and rows, ignoring order. Only floats are compared with a tolerance."""
    actual, expected = result_df.toArrow(), run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{actual.schema}\nshould be\n{expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{data_dir}: {len(actual)} rows, not {len(expected)}"

    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols + float_cols:
        if actual[name].equals(expected[name]):
            continue
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
        for row_index, (actual_value, expected_value) in enumerate(pairs):
            assert actual_value == expected_value or (
                name in float_cols and _is_close(actual_value, expected_value)
            ), f"{data_dir}: {name} should be {expected_value!r} in {actual.slice(row_index, 1).to_pylist()}"


def _column_types(table: pa.Table) -> dict[str, pa.DataType]:
    return {field.name: field.type for field in table.schema}


def _is_close(actual: float | None, expected: float | None) -> bool:
    return None not in (actual, expected) and math.isclose(
        actual, expected, rel_tol=1e-8, abs_tol=1e-6
    )

"""Compare results as multisets of rows, tolerating float differences from summation order."""

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugefold.plain_sql import with_shared_ctes
from gaugefold.sources.tables import INPUT_TABLES


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return the rows as tuples, sorted by non-float columns and then by float columns."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (i, value)
            for i, value in enumerate(row)
            if not isinstance(value, float | None)
        ]
        return exact_values, [
            f"{value:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, result), key=sort_key)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that both results contain the same rows, ignoring order."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_column_types(table: pa.Table) -> list[tuple]:
    """Return each column's name and type, using the element type for list columns."""
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text; this is the executed plan once ``df`` is collected."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for spec in INPUT_TABLES:
            path = Path(data_dir) / f"{spec.name}.parquet"
            connection.execute(f"CREATE VIEW {spec.name} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def select(statement: str, data_dir: str) -> list[tuple]:
    """Return the sorted rows of a query that may use shared CTEs such as ``finite_samples``."""
    return collect_sorted_rows(run_sql(with_shared_ctes(statement), data_dir))

"""Helpers for comparing a DataFrame's rows and schema with a DuckDB reference query."""

import io
import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from bonusgrid.schemas import TABLE_SCHEMAS


def run_sql(
    data_dir: str, query: str, tables: Iterable[str] = TABLE_SCHEMAS
) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def assert_matches_sql(
    df: DataFrame, data_dir: str, query: str, tables: Iterable[str] = TABLE_SCHEMAS
) -> int:
    """Assert that column names, types and rows match, ignoring row order. Return the row count."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query, tables)
    assert _column_types(actual) == _column_types(expected)
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual_rows = Counter(_to_tuples(actual, exact_cols))
    expected_rows = Counter(_to_tuples(expected, exact_cols))
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    if unexpected or missing:
        raise AssertionError(
            f"{unexpected.total()} surplus rows {list(unexpected)[:3]}, "
            f"{missing.total()} missing rows {list(missing)[:3]}"
        )
    if float_cols:
        actual_rows, expected_rows = (
            sorted(_to_tuples(t, exact_cols + float_cols), key=_sort_key)
            for t in (actual, expected)
        )
        for left, right in zip(actual_rows, expected_rows, strict=True):
            assert all(
                map(_is_close, left[len(exact_cols) :], right[len(exact_cols) :])
            ), (left, right)
    return actual.num_rows


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame's rows as a multiset of tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    return Counter(_to_tuples(table, table.column_names))


def to_row_counts(rows: Iterable[Mapping], columns: Sequence[str]) -> Counter:
    """Convert row mappings to a multiset of tuples, comparable with `collect_row_counts`."""
    return Counter(tuple(row[name] for name in columns) for row in rows)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue().partition("== Initial Plan ==")[0]


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalise_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list<{data_type.value_type}>"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalise_type(field.type)) for field in table.schema]


def _to_tuples(table: pa.Table, columns: list[str]) -> list[tuple]:
    def to_python_values(column: pa.ChunkedArray) -> list:
        if pa.types.is_timestamp(column.type):
            return column.cast(pa.int64()).to_pylist()
        if pa.types.is_list(column.type):
            return [
                None if item is None else tuple(item) for item in column.to_pylist()
            ]
        return column.to_pylist()

    return list(zip(*(to_python_values(table[name]) for name in columns), strict=True))


def _sort_key(row: tuple) -> list:
    return [(value is None, value) for value in row]


def _is_close(left: float | None, right: float | None) -> bool:
    if left is None or right is None:
        return left is right
    return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)

"""Helpers for comparing Spark results with DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from stowline.definitions import build_sql_definition
from stowline.sources.schemas import SCHEMAS


def sql(folder: str, statement: str) -> pa.Table:
    """Run ``statement`` in DuckDB against the tables in a snapshot folder."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(folder: str, name: str) -> list[dict]:
    """Run the SQL definition ``name`` and return its rows as dictionaries."""
    return sql(folder, build_sql_definition(name)).to_pylist()


def collect_records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples, with nulls last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    row_tuples = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(row_tuples, key=lambda row: [_sort_key(value) for value in row])


def assert_matches_definition(df: DataFrame, folder: str, name: str) -> int:
    """Assert that ``df`` matches the SQL definition ``name`` and return the row count.

    Compares column names, types and rows, including duplicates.
    """
    actual = df.toArrow()
    expected = sql(folder, build_sql_definition(name))
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows(actual), rows(expected), strict=True):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    return actual.num_rows


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_key(value: object) -> tuple:
    return (value is None, float(f"{value:.9g}") if isinstance(value, float) else value)


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return found == wanted

"""Helpers for comparing query results regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples, with floating-point columns last in the sort key."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns or table.column_names)
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    sort_indices = sorted(range(table.num_columns), key=is_float.__getitem__)

    def sort_key(row: tuple) -> list:
        return [
            () if row[i] is None else (round(row[i], 7) if is_float[i] else row[i],)
            for i in sort_indices
        ]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, tolerating floating-point error caused by summation order."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} should be {schemas[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows should be {expected.num_rows}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"


def _is_close(a: object, b: object) -> bool:
    both_floats = isinstance(a, float) and isinstance(b, float)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if both_floats else a == b

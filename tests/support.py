"""Helpers for finding the sample tables and comparing results."""

import math
import os
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def get_data_folder(scale_factor: str) -> str:
    """Return the path to the sample tables for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a DuckDB statement over the input tables in a folder."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def _rows(table: pa.Table, floats_last: bool = False) -> list[tuple]:
    def normalize_timezone(value: object) -> object:
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    columns = table.columns
    if floats_last:
        columns = sorted(columns, key=lambda column: pa.types.is_floating(column.type))
    rows = zip(
        *(
            [normalize_timezone(value) for value in column.to_pylist()]
            for column in columns
        )
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only ``columns``."""
    return _rows((df.select(*columns) if columns else df).toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and allowing a float tolerance."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        _rows(actual, floats_last=True), _rows(expected, floats_last=True)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-8)
    return got == wanted

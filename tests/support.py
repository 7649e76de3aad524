"""Helpers for building small test tables and comparing job output with its reference SQL."""

import math
import os
import sys
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from visitledger.sources.schemas import SCHEMAS

# Default values for columns a test row omits. Any other omitted column is null.
ROW_DEFAULTS = {
    "hospcode": "00001",
    "loaded_at": "2025-08-01",
    "received_at": "2025-08-05",
}

_PARSERS = {
    "date": date.fromisoformat,
    "timestamp": datetime.fromisoformat,
    "decimal": Decimal,
}
_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample tables")
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from dict rows, parsing date, timestamp and decimal strings."""
    schema = to_arrow_schema(SCHEMAS[name])
    parsers = {
        field.name: parser
        for field in SCHEMAS[name]
        for type_prefix, parser in _PARSERS.items()
        if field.dataType.simpleString().startswith(type_prefix)
    }

    def parse_row(row: Mapping) -> dict:
        assert set(row) <= set(
            schema.names
        ), f"{name} has no {set(row) - set(schema.names)}"
        return {
            key: (
                parsers[key](value)
                if key in parsers and isinstance(value, str)
                else value
            )
            for key, value in (ROW_DEFAULTS | dict(row)).items()
        }

    return pa.Table.from_pylist([parse_row(row) for row in rows], schema)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables as Parquet and return the folder path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.pop(name, [])), folder / f"{name}.parquet"
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


def list_data_files(folder: str) -> list[Path]:
    """Recursively list the Spark part files in a folder. Their names change on every write."""
    return sorted(Path(folder).rglob("part-*"))


def count_python_calls(func: Callable[[], object]) -> tuple[object, int]:
    """Return the result of `func` and its Python call count, a deterministic proxy for run time."""
    event_counts = Counter()
    previous_profiler = sys.getprofile()

    def count_event(_frame: object, event: str, _arg: object) -> None:
        event_counts[event] += 1

    sys.setprofile(count_event)
    try:
        return func(), event_counts["call"]
    finally:
        sys.setprofile(previous_profiler)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the folder's tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        files = f"{path}/*.parquet" if path.is_dir() else str(path)
        connection.read_parquet(files).create_view(name)
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sort_rows(map(tuple, df.select(*columns or ["*"]).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, ignoring floats because rounding differs between engines."""
    return sorted(
        rows,
        key=lambda row: [(v is not None, v) for v in row if not isinstance(v, float)],
    )


def assert_df_equal(df: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB relation."""
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    actual_rows = collect_sorted_rows(df)
    expected_rows = sort_rows(expected.fetchall())
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_close, actual_row, expected_row)
        ), f"\n{actual_row}\ninstead of\n{expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other

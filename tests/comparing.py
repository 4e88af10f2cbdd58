"""Compare results as multisets of rows, with a floating-point tolerance."""

import datetime
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from dewpoint.schemas import TABLES


def run_sql(sql_text: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in TABLES:
            # If DuckDB read the files directly, it would trust Parquet statistics that omit NaN.
            connection.register(
                table, pq.read_table(Path(data_dir) / f"{table}.parquet")
            )
        return connection.sql(sql_text).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive UTC datetimes."""
    table = _strip_timezones(result)
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, sql_text: str, data_dir: str
) -> None:
    actual_table = _strip_timezones(actual)
    expected_table = run_sql(sql_text, data_dir)
    assert (
        actual_table.column_names == expected_table.column_names
    ), f"columns are {actual_table.column_names}"
    assert (
        actual_table.schema.types == expected_table.schema.types
    ), f"types are {actual_table.schema.types}"
    assert_rows_equal(actual_table, collect_rows(expected_table))


def instant(millis: int) -> datetime.datetime:
    """Convert epoch milliseconds to a naive UTC datetime, as returned by `collect_rows`."""
    return datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=millis)


def _strip_timezones(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, types)))


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so rounding errors cannot reorder rows that have a key."""
    exact = [repr(value) for value in row if not isinstance(value, float)]
    rounded = [
        (
            math.isnan(value),
            0 if math.isnan(value) else round(value + math.pi * 1e-8, 6),
        )
        for value in row
        if isinstance(value, float)
    ]
    return exact, rounded

"""Shared test helpers."""

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pricecast.sources.datasets import SCHEMAS, table_path
from tests.odd_data import make_arrow_table

RELATIVE_TOLERANCE = 1e-9


def data_dir(scale: str) -> str:
    """Return the directory of the provided dataset for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def spark_settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Override Spark session config for the duration of a `with` block."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def recorded_actions(spark: SparkSession) -> Iterator[list[str]]:
    """Record the name of each `count` or `collect` call on any DataFrame within a `with` block."""
    calls, df_class = [], type(spark.range(0))

    def make_spy(name: str):
        action = getattr(df_class, name)

        def wrapper(df: DataFrame):
            calls.append(name)
            return action(df)

        return wrapper

    with patch.multiple(df_class, count=make_spy("count"), collect=make_spy("collect")):
        yield calls


def run_sql(sql: str, dataset_dir: str) -> pa.Table:
    """Run DuckDB SQL against the tables in a dataset directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = table_path(dataset_dir, name)
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            if os.path.exists(path):
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from test rows and a DDL schema string."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def read_input_rows(dataset_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(table_path(dataset_dir, table_name)).to_pylist()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as sorted tuples, with timestamps as epoch microseconds."""
    return list(
        zip(*(column.to_pylist() for column in _normalize_table(table).columns))
    )


def assert_rows_equal(
    actual: DataFrame | pa.Table | list[tuple], expected: list[tuple]
) -> None:
    """Assert that the rows match `expected` within floating-point tolerance, ignoring row order."""
    actual = sorted(
        actual if isinstance(actual, list) else to_sorted_rows(actual), key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_floating(actual_col.type):
            actual_col = actual_col.to_numpy()
            expected_col = expected_col.cast(pa.float64()).to_numpy()
            np.testing.assert_allclose(
                actual_col, expected_col, RELATIVE_TOLERANCE, 1e-15, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _normalize_table(table: DataFrame | pa.Table) -> pa.Table:
    """Cast timestamps to epoch microseconds and sort the rows, by non-float columns first."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    keys = [key for column in columns for key in _to_sort_columns(column)]
    keys = [pc.round(key, 9) if pa.types.is_floating(key.type) else key for key in keys]
    keys.sort(key=lambda key: pa.types.is_floating(key.type))
    names = [str(index) for index in range(len(keys))]
    sort_indices = pc.sort_indices(
        pa.table(keys, names), [(name, "ascending") for name in names]
    )
    return pa.table(columns, table.column_names).take(sort_indices)


def _to_sort_columns(column: pa.ChunkedArray) -> list[pa.ChunkedArray]:
    """Return sort keys: the column itself or, for lists, up to four leading positions present in every list."""
    if not pa.types.is_list(column.type):
        return [column]
    min_length = pc.min(pc.list_value_length(column)).as_py() or 0
    return [pc.list_element(column, index) for index in range(min(min_length, 4))]


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so rounding cannot reorder rows that differ in them."""
    exact_keys = [
        (0,) if v is None or isinstance(v, float | list) else (1, v) for v in row
    ]
    return exact_keys, [
        float(f"{v:.9g}") if isinstance(v, float) else -math.inf for v in row
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=RELATIVE_TOLERANCE, abs_tol=1e-15)
    return got == wanted

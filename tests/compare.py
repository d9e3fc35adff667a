"""Helpers for comparing results, ignoring row order and floating-point rounding error."""

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlife.sources.tables import TABLE_SCHEMAS, get_table_path

TOLERANCE = 1e-7


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a job's SQL query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame | pa.Table, query: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the output of ``query``."""
    actual = _to_arrow(result)
    expected = run_sql(query, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual, expected)


def assert_same_rows(actual, expected, tolerance: float = TOLERANCE) -> None:
    """Assert that two tables have the same columns and rows. Each may be Spark, pandas or Arrow."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    non_float_cols = [
        field.name for field in actual.schema if not _is_float_type(field.type)
    ]
    sort_keys = [(name, "ascending") for name in non_float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_values = actual[name].to_pylist()
        expected_values = expected[name].to_pylist()
        if name in non_float_cols:
            np.testing.assert_array_equal(
                np.array(actual_values, object), np.array(expected_values, object), name
            )
            continue
        np.testing.assert_array_equal(
            actual[name].is_null(), expected[name].is_null(), name
        )
        actual_values = np.array(actual_values, float)
        expected_values = np.array(expected_values, float)
        np.testing.assert_allclose(
            actual_values, expected_values, tolerance, tolerance, err_msg=name
        )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def _to_arrow(table) -> pa.Table:
    if isinstance(table, pd.DataFrame):
        return pa.Table.from_pandas(table, preserve_index=False)
    return table.toArrow() if isinstance(table, DataFrame) else table


def _is_float_type(data_type: pa.DataType) -> bool:
    return pa.types.is_floating(getattr(data_type, "value_type", data_type))


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]

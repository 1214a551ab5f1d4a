"""Helpers for comparing Spark results with DuckDB results computed from the same files."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(data_dir: str, sql: str, **views: DataFrame) -> pa.Table:
    """Run SQL in DuckDB against the fleet tables, registering each keyword DataFrame as a view of that name."""
    with connect(data_dir) as connection:
        for name, df in views.items():
            connection.register(name, to_arrow(df))
        return connection.sql(sql).to_arrow_table()


def to_arrow(df: DataFrame) -> pa.Table:
    """Collect a DataFrame as an Arrow table, casting timestamps to naive UTC to match the DuckDB results."""
    table = df.toArrow()
    naive_fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(naive_fields))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame, or the given columns of it, as sorted tuples with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a tolerance, as summation order varies."""
    assert actual.column_names == expected.column_names
    assert [_type_name(field.type) for field in actual.schema] == [
        _type_name(field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    left = _to_sorted_pandas(actual)
    right = _to_sorted_pandas(expected)
    for field in actual.schema:
        actual_col = left[field.name]
        expected_col = right[field.name]
        if pa.types.is_floating(field.type):
            same = np.isclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, equal_nan=True
            )
            assert (
                actual[field.name].null_count == expected[field.name].null_count
            ), field.name
        else:
            same = (
                (actual_col == expected_col) | (actual_col.isna() & expected_col.isna())
            ).to_numpy()
        assert (
            same.all()
        ), f"{field.name} differs in {(~same).sum()} rows:\n{left[~same].head()}\n{right[~same].head()}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` contains exactly the rows that ``sql`` returns for the tables in ``data_dir``."""
    assert_same_rows(to_arrow(df), run_sql(data_dir, sql))


def assert_sql_checks_pass(
    result_df: DataFrame, data_dir: str, checks_sql: str
) -> None:
    """Assert that SQL over the fleet tables and the ``result`` view returns at least one row and only true values."""
    check_results = run_sql(data_dir, checks_sql, result=result_df)
    assert check_results.num_rows > 0
    assert [
        name
        for name in check_results.column_names
        if not all(check_results[name].to_pylist())
    ] == []


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list<{data_type.value_type}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    pdf = table.to_pandas(integer_object_nulls=True, timestamp_as_object=False)
    for field in table.schema:
        if pa.types.is_list(field.type):
            pdf[field.name] = pdf[field.name].map(tuple)
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in pdf.columns if name not in float_cols]
    sort_keys = pd.concat([pdf[exact_cols], pdf[float_cols].round(7)], axis=1)
    return pdf.loc[sort_keys.sort_values(exact_cols + float_cols).index].reset_index(
        drop=True
    )

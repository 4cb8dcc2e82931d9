"""Helpers for comparing a DataFrame with the result of a DuckDB query on the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        conn.read_parquet(str(file_pattern)).create_view(path.stem)
    return conn


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding errors."""
    with connect_duckdb(data_dir) as conn:
        conn.register("actual", df.toArrow())
        conn.execute(f"CREATE TABLE expected AS {query}")
        actual = conn.table("actual")
        expected = conn.table("expected")
        assert list(zip(actual.columns, actual.types)) == list(
            zip(expected.columns, expected.types)
        )
        actual_table, expected_table = (
            table.order("ALL").to_arrow_table() for table in (actual, expected)
        )

        def format_diff() -> str:
            unexpected = conn.sql(
                "FROM actual EXCEPT ALL FROM expected LIMIT 5"
            ).fetchall()
            missing = conn.sql(
                "FROM expected EXCEPT ALL FROM actual LIMIT 5"
            ).fetchall()
            return f"unexpected: {unexpected!s:.1000}\nmissing: {missing!s:.1000}"

        assert actual_table.num_rows == expected_table.num_rows, format_diff()
        for name in actual_table.column_names:
            assert _values_match(
                actual_table[name], expected_table[name]
            ), f"column {name}\n{format_diff()}"


def _values_match(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> bool:
    if not pa.types.is_floating(actual.type):
        return actual.equals(expected)
    is_close = np.allclose(
        actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=0, equal_nan=True
    )
    return is_close and actual.is_null().equals(expected.is_null())

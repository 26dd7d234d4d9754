"""Helper for running SQL against a dataset with DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    """Register each Parquet file in ``data_dir`` as a view, run ``sql`` and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for file in data_dir.glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()

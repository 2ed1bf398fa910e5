"""DuckDB views over a data folder's stored tables, for comparing reports with SQL."""

from __future__ import annotations

import os

import duckdb

TABLES = ("subscribers", "subscriber_changes", "subscriber_csv", "known_values")


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with each stored table registered as a view."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/**/*.parquet')"
                        if os.path.isdir(path) else
                        f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con

"""Run the reference DuckDB statements over a folder of test tables."""

from __future__ import annotations

import duckdb
import pandas as pd

TABLES = ("tag_reads", "tag_rates", "hatchery_releases", "site_antennas", "site_edges", "array_outages")


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def run(con: duckdb.DuckDBPyConnection, sql: str) -> pd.DataFrame:
    return con.execute(sql).df()

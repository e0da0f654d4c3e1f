"""Run a reference statement in DuckDB over the stored tables."""

from __future__ import annotations

import os

import duckdb

TABLES = ("raw_accounts", "account_updates", "rule_weights")


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = os.path.join(tables_dir, f"{name}.parquet")
            if os.path.isdir(path):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
            elif os.path.exists(path):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        return con.execute(sql).fetchall()
    finally:
        con.close()

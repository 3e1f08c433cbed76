"""Helpers for running reference SQL queries in DuckDB."""

import duckdb

from rollbook.sources.schemas import STAGING_TABLES


def run_sql(staging_dir, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` against the tables in ``staging_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in STAGING_TABLES:
            connection.read_parquet(f"{staging_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def fetch_sql_rows(staging_dir, sql: str) -> list[tuple]:
    """Run ``sql`` against the tables in ``staging_dir`` and return the rows."""
    return run_sql(staging_dir, sql)[1]

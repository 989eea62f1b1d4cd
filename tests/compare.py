"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ["kol_den1", "kol_den2", "kol_sei1", "kol_sei2", "kol_ket", "kol_com1", "races_uma_odds_kol",
          "races_uma_odds_jvd_new", "source_job_log"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def compare(spark_df, con, sql: str) -> tuple[list, list, list[str], list[str]]:
    rel = con.sql(sql)
    d_cols = rel.columns
    d_rows = rows_of(rel.fetchall())
    s_rows = rows_of(spark_df.collect())
    return s_rows, d_rows, spark_df.columns, d_cols

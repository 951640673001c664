"""Compare a job's rows with its DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("acct_transaction", "acct_alert", "acct_predict")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def mismatch(spark_rows, spark_cols, sql_rows, sql_cols) -> str | None:
    if list(spark_cols) != list(sql_cols):
        return f"columns differ: {spark_cols} vs {sql_cols}"
    a, b = as_multiset(spark_rows), as_multiset(sql_rows)
    if a == b:
        return None
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return f"{sum((a - b).values())} rows only in Spark {only_a}; {sum((b - a).values())} only in SQL {only_b}"

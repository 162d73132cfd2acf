"""Compare a Spark result with reference SQL run by DuckDB on the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["agent_batch", "customer_batch", "policy_batch", "claim_batch", "feed_lines"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def sql_rows(data_dir: str, sql: str):
    con = duck(data_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def diff(df, sql: str, data_dir: str, show: int = 5) -> str | None:
    """None when equal as multisets with the same column names, else a description."""
    sn, sr = spark_rows(df)
    dn, dr = sql_rows(data_dir, sql)
    if [c.lower() for c in sn] != [c.lower() for c in dn]:
        return f"columns differ: spark {sn} vs sql {dn}"
    a, b = normalize(sr), normalize(dr)
    if a == b:
        return None
    only_s = list((a - b).elements())[:show]
    only_d = list((b - a).elements())[:show]
    return (f"rows differ: spark {len(sr)} vs sql {len(dr)}; "
            f"only in spark {only_s}; only in sql {only_d}")

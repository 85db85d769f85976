"""Compare a Spark result with reference SQL run by DuckDB over the same raw feeds."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

from reelhouse.sources.feeds import FEED_SCHEMAS, LOG_SCHEMAS


def run_sql(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for feed in [*FEED_SCHEMAS, *LOG_SCHEMAS]:
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{root}/{feed}.parquet')")
    cur = con.execute(sql)
    records = cur.fetchall()
    return [d[0] for d in cur.description], records


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return pd.Timestamp(v).tz_convert("UTC").isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, bool):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, rows([tuple(r) for r in df.collect()])


def sql_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    cols, records = run_sql(root, sql)
    return cols, rows(records)


def assert_same(df, root: str, sql: str) -> None:
    cols, got = spark_rows(df)
    ref_cols, want = sql_rows(root, sql)
    assert cols == ref_cols, f"columns differ: {cols} vs {ref_cols}"
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first differing row:\n spark {a}\n   sql {b}"

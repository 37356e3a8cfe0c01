"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import math
import os

TABLES = ["text_lines", "articles", "passengers", "manifest_updates", "flowers", "car_models", "roster",
          "csv_file_lines", "ports"]


def duckdb_rows(data_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalised(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def diff(spark_df, data_dir: str, sql: str, digits: int = 6):
    """Return None when equal as multisets (floats rounded), else a short description."""
    cols, expected = duckdb_rows(data_dir, sql)
    got = spark_rows(spark_df)
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in cols]:
        return f"columns differ: {spark_df.columns} vs {cols}"
    a, b = normalised(got, digits), normalised(expected, digits)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    return (f"rows differ: spark {len(a)} vs sql {len(b)}; only spark {list(sa - sb)[:3]}; "
            f"only sql {list(sb - sa)[:3]}")

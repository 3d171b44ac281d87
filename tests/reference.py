"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["price_writes", "actual_prices", "quality_audit", "generated_reviews", "movies",
          "critic_reviews", "actuals_wide", "price_requests", "price_responses", "review_responses"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in row)


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    return df.columns, rows


def rows_of_duck(con, sql) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    rows = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    return cols, rows


def same_values(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def diff(spark_result, duck_result, limit: int = 5) -> list[str]:
    """Differences between two results compared as multisets of rows."""
    scols, srows = spark_result
    dcols, drows = duck_result
    problems = []
    if list(scols) != list(dcols):
        problems.append(f"columns differ: {scols} vs {dcols}")
        return problems
    if len(srows) != len(drows):
        problems.append(f"row counts differ: spark {len(srows)} vs reference {len(drows)}")
    srows = sorted(srows, key=_key)
    drows = sorted(drows, key=_key)
    for s, d in zip(srows, drows):
        if not all(same_values(x, y) for x, y in zip(s, d)):
            problems.append(f"spark {s} != reference {d}")
            if len(problems) >= limit:
                break
    return problems

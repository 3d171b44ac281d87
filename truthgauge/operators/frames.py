"""Small general operators: ordering, first rows, unions, distinct values, first
row per key, value counts, ranks, growth, calendar parts, periods and errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_col(key: str | tuple[str, bool], nulls_last: bool) -> Column:
    name, ascending = (key, True) if isinstance(key, str) else key
    c = F.col(name)
    if ascending:
        return c.asc_nulls_last() if nulls_last else c.asc_nulls_first()
    return c.desc_nulls_last() if nulls_last else c.desc_nulls_first()


def sort_report(df: DataFrame, keys: Sequence[str | tuple[str, bool]], nulls_last: bool = True) -> DataFrame:
    """Order by ``keys``: a name (ascending) or (name, ascending). NULLs last by default."""
    return df.orderBy(*[_order_col(k, nulls_last) for k in keys])


def first_rows(df: DataFrame, order: Sequence[str | tuple[str, bool]], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-k: each task keeps its own top n)."""
    return sort_report(df, order).limit(n)


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Union by column name, keeping duplicates; missing columns become NULL."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of one column, in order."""
    return df.select(col).distinct().orderBy(F.col(col).asc_nulls_first())


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row per key in ``order`` ascending (``order`` must identify a row).

    Found with ``min(struct(order..., rest...))``, so rows are reduced per task
    before the shuffle and a hot key costs no single task its whole group.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest])
    g = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return g.select(*keys, *[F.col("_first." + c).alias(c) for c in list(order) + rest]).select(*df.columns)


def value_counts(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Rows per non-NULL value, most frequent first (ties by value)."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))
              .orderBy(F.col(name).desc(), F.col(col).asc()))


def rank_by(df: DataFrame, metric: str, name: str = "rank", ascending: bool = True,
            nulls_first: bool = True) -> DataFrame:
    """Rank rows by ``metric`` with gaps after ties. Meant for report-sized frames
    (one row per model or area): the window has no partition."""
    c = F.col(metric)
    o = (c.asc_nulls_first() if nulls_first else c.asc_nulls_last()) if ascending else \
        (c.desc_nulls_first() if nulls_first else c.desc_nulls_last())
    return df.withColumn(name, F.rank().over(Window.orderBy(o)).cast("int"))


def period_growth(df: DataFrame, col: str, by: Sequence[str], order: Sequence[str],
                  name: str | None = None) -> DataFrame:
    """Percentage change of ``col`` from the previous present row of the same group;
    NULL for the first row or a NULL or zero previous value."""
    w = Window.partitionBy(*by).orderBy(*order)
    prev = F.lag(col).over(w)
    return df.withColumn(name or f"{col}_growth_pct", F.try_divide(F.col(col) - prev, prev) * F.lit(100.0))


def calendar_parts(df: DataFrame, month_col: str = "month") -> DataFrame:
    """Year, month number and first-of-month date of a 'YYYY-MM' text column
    (NULL parts for malformed text)."""
    y = F.substring(month_col, 1, 4).try_cast("int")
    m = F.substring(month_col, 6, 2).try_cast("int")
    ok = F.col(month_col).rlike("\\A[0-9]{4}-(0[1-9]|1[0-2])\\z")
    return df.withColumn("year", F.when(ok, y)).withColumn("month_num", F.when(ok, m)) \
             .withColumn("month_start", F.when(ok, F.make_date(y, m, F.lit(1))))


def filter_period(df: DataFrame, start: str, end: str, col: str = "month") -> DataFrame:
    """Rows whose ``col`` lies in [start, end], both inclusive (text or dates)."""
    return df.filter(F.col(col).between(F.lit(start), F.lit(end)))


def error_columns(df: DataFrame, predicted: str, actual: str) -> DataFrame:
    """Signed error (predicted - actual), absolute error and absolute error as a
    percentage of the actual (NULL for a zero actual)."""
    p = F.col(predicted).cast("double")
    a = F.col(actual).cast("double")
    return (df.withColumn("error", p - a).withColumn("abs_error", F.abs(p - a))
              .withColumn("pct_error", F.try_divide(F.abs(p - a), a) * F.lit(100.0)))


def migrate_table(df: DataFrame, renames: dict[str, str] | None = None,
                  casts: dict[str, str] | None = None) -> DataFrame:
    """Rename columns in place and change column types; row content is unchanged."""
    out = df.withColumnsRenamed(renames or {})
    for c, t in (casts or {}).items():
        out = out.withColumn(c, F.col(c).cast(t))
    return out

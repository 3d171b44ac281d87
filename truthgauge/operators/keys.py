"""Keyed deduplication and size-checked joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast to every executor (about
# 20 MB for the narrow sides broadcast here); the session setting
# truthgauge.broadcast.maxRows overrides it.
BROADCAST_MAX_ROWS = 500_000


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that is greatest by ``order`` (compared left to right).

    NULL key values form a key of their own. The winner is found with a
    ``max(struct(order..., rest...))`` aggregate, so every map task first keeps
    one row per key (partial aggregation) before the shuffle: a key written
    millions of times ships one row per task, and the result does not depend on
    input order or partitioning. ``order`` columns must never be NULL and must
    identify a row up to exact copies.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest])
    merged = df.groupBy(*keys).agg(F.max(packed).alias("_winner"))
    return merged.select(*[F.col(k) for k in keys],
                         *[F.col("_winner." + c).alias(c) for c in list(order) + rest]
                         ).select(*df.columns)


def is_small(df: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``df``, which must be cheap to count, has few enough rows to be broadcast."""
    if max_rows is None:
        max_rows = int(df.sparkSession.conf.get("truthgauge.broadcast.maxRows", str(BROADCAST_MAX_ROWS)))
    return df.count() <= max_rows


def bounded(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The row count is checked first, so ``df`` must be cheap to count: a stored
    table (a metadata-only count) or a materialised frame. Above the bound the
    frame is returned unmarked and Spark joins it by shuffle.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's checkpoint folder and read it from there.

    For frames that a plan reads more than once (a series feeding several
    statistics, group statistics that are size-checked before a broadcast): the
    upstream work runs once, and the lineage is cut so a lost executor does not
    recompute it.
    """
    from ..session import ensure_checkpoint_dir
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def small_side(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Materialise a derived frame that should be small (one row per group) and
    broadcast it when its row count is within ``max_rows``."""
    return bounded(materialize(df), max_rows)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL, keeping one copy of each key column."""
    r = right.select(*[F.col(k).alias("_r_" + k) for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r["_r_" + k])
        cond = c if cond is None else cond & c
    if how in ("semi", "left_semi", "anti", "left_anti"):
        return left.join(r, cond, how)
    out = left.join(r, cond, how)
    if how in ("inner", "left", "left_outer"):
        return out.drop(*["_r_" + k for k in keys])
    return out.select(*[F.coalesce(left[k], F.col("_r_" + k)).alias(k) for k in keys],
                      *[c for c in out.columns if c not in keys and not c.startswith("_r_")])

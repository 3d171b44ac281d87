"""The quality audit log: per-run checks, migration and recent entries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rounding import half_up
from ..operators.frames import migrate_table
from ..operators.ordering import global_position
from ..sources.tables import read_table
from .prices import HIGH_PRICE, LOW_PRICE

AUDIT_COLUMNS = ["log_id", "run_id", "model", "area", "check_name", "records_checked",
                 "records_failed", "failure_rate", "severity", "logged_at"]

RUN_CHECKS = ["null_price_check", "out_of_range_check"]


def run_checks(stored: DataFrame, first_log_id: F.Column, logged_at: F.Column | None = None,
               run_ids: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """Two audit rows per (run_id, model, area) of the stored prices, of all runs or
    of ``run_ids``, a list or a frame with that column:
    'null_price_check' (warning on any NULL) and 'out_of_range_check' (critical on
    any value outside the range), else 'info'. Log ids follow ``first_log_id`` in
    (run_id, model, area, check_name) order, NULLs first."""
    if run_ids is not None and not isinstance(run_ids, DataFrame):
        stored = stored.filter(F.col("run_id").isin(list(run_ids)))
    p = F.col("price_usd")
    g = stored.groupBy("run_id", "model", "area").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(p.isNull()).alias("nulls"),
        F.count_if(p.isNotNull() & ((p < LOW_PRICE) | (p > HIGH_PRICE))).alias("oor"))
    if isinstance(run_ids, DataFrame):
        g = g.join(run_ids, "run_id", "left_semi")
    checks = F.array(
        F.struct(F.lit("null_price_check").alias("check_name"), F.col("nulls").alias("records_failed"),
                 F.when(F.col("nulls") > 0, "warning").otherwise("info").alias("severity")),
        F.struct(F.lit("out_of_range_check").alias("check_name"), F.col("oor").alias("records_failed"),
                 F.when(F.col("oor") > 0, "critical").otherwise("info").alias("severity")))
    rows = g.select("run_id", "model", "area", F.col("checked").alias("records_checked"), F.inline(checks))
    return log_quality_checks(rows, first_log_id, logged_at)


def next_id(df: DataFrame, col: str) -> F.Column:
    """Largest existing ``col`` plus one, as a literal (1 for an empty table)."""
    m = df.agg(F.max(col)).collect()[0][0]
    return F.lit((m or 0) + 1)


def migrated(audit: DataFrame) -> DataFrame:
    """Rename model to version and keep run ids as text; nothing else changes."""
    return migrate_table(audit, {"model": "version"}, {"run_id": "string"})


def log_quality_checks(checks: DataFrame, first_log_id: F.Column,
                       logged_at: F.Column | None = None) -> DataFrame:
    """Audit rows for arbitrary checks: rate = failed / checked to 4 places (0 when
    nothing was checked), severity 'info' when absent, log ids in (run_id, model,
    area, check_name) order. The caller appends the result in one write."""
    rate = F.coalesce(half_up(F.try_divide(F.col("records_failed").cast("double"),
                                           F.col("records_checked")), 4), F.lit(0.0))
    rows = checks.withColumn("failure_rate", rate.cast("decimal(7,4)")) \
                 .withColumn("severity", F.coalesce(F.col("severity"), F.lit("info")))
    pos = global_position(rows, ["run_id", "model", "area", "check_name"], "_p")
    ts = logged_at if logged_at is not None else F.current_timestamp()
    return pos.select((first_log_id + F.col("_p")).cast("bigint").alias("log_id"), "run_id", "model", "area",
                      "check_name", F.col("records_checked").cast("bigint"),
                      F.col("records_failed").cast("bigint"), "failure_rate", "severity",
                      ts.alias("logged_at"))


def recent(audit: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest entries (top-k per task, then merged), failure rate as a percentage."""
    top = audit.orderBy(F.col("logged_at").desc(), F.col("log_id").desc()).limit(n)
    return top.select("log_id", "run_id", "model", "area", "check_name", "records_checked",
                      "records_failed", half_up(F.col("failure_rate").cast("double") * F.lit(100.0), 2)
                      .alias("failure_pct"), "severity", "logged_at")


def recent_audit(spark: SparkSession, base: str) -> DataFrame:
    return recent(read_table(spark, base, "quality_audit"))

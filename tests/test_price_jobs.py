"""Gaps, releases, revisions and pending audits of price data, and the KPI reports on a
few rows worked out by hand. All rows are made up for the tests or come from the tables."""

import os
import re
import uuid
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from truthgauge.plans import actuals, generation, jobs, prices, releases
from truthgauge.session import store_dir
from truthgauge.sources.tables import SnapshotStore, read_table

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def _store(spark):
    return SnapshotStore(spark, f"{store_dir(spark)}/test-{uuid.uuid4().hex}")


@FOLDERS
def test_missing_months(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    plan = {r.request_id: r for r in generation.price_rerun_plan(spark, base).collect()}
    requests = pd.read_parquet(os.path.join(base, "price_requests.parquet")).set_index("request_id")
    replies = pd.read_parquet(os.path.join(base, "price_responses.parquet")).groupby("request_id").size()
    elements = generation.classify_prices(spark, base).filter("category = 'valid'") \
        .join(jobs.ingest_price_responses(spark, base).select("response_id", "position", "area"), ["response_id", "position"])
    delivered = defaultdict(set)
    for r in elements.collect():
        if r.area == requests.area[r.request_id]:
            delivered[r.request_id].add(r.month)
    for i, q in requests.iterrows():
        last = 12 if q.year < q.requested_at.year else q.requested_at.month if q.year == q.requested_at.year else 0
        asked = [f"{q.year}-{m:02d}" for m in range(1, last + 1)]
        if not asked:
            assert i not in plan
            continue
        missing = [m for m in asked if m not in delivered[i]]
        n = int(replies.get(i, 0))
        status = "complete" if not missing else "unanswered" if not n else "failed" if len(missing) == last else "partial"
        assert tuple(plan.pop(i)) == (i, q.model, q.area, q.year, n, last, last - len(missing), missing, status)
    assert not plan


@FOLDERS
def test_every_stored_price_is_released_or_quarantined(spark, data_dir, folder):
    base, store = os.path.join(data_dir, folder), _store(spark)
    series = releases.release_price_series(spark, base, store)
    stored = prices.stored_prices(read_table(spark, base, "price_writes"))
    rejected = store.read("price_quarantine")
    key = ["run_id", "area", "month"]
    released = stored.join(rejected.select(*[F.col(c).alias("r_" + c) for c in key]),
                           F.expr(" AND ".join(f"{c} <=> r_{c}" for c in key)), "left_anti")
    assert released.count() + rejected.count() == stored.count()
    assert released.select("model", "area", "month").distinct().count() == series.count()
    assert rejected.filter("reason IS NULL").count() == 0


def test_reasons_of_rejection(spark):
    when = datetime(2025, 1, 1)
    rows = [("a", "2024-01", "LA", "m", 500_000, None), ("a", "2024-1", "", "m", None, "missing_key"),
            ("a", "2024-01", "SD", None, 1, "missing_key"), ("a", "2024-13", "LA", "m", None, "malformed_month"),
            ("b", "2024-01", "LA", "m", None, "null_price"), ("b", "2024-02", "LA", "m", 99_999, "out_of_range"),
            ("b", "2024-03", "LA", "m", 700_000, "failed_run"), ("c", "2024-01", "LA", "m", 5_000_000, None)]
    rows += [("a", f"2023-{m:02d}", "LA", "m", 600_000, None) for m in range(1, 11)]
    frame = spark.createDataFrame([(*r, when) for r in rows],
                                  "run_id string, month string, area string, model string, price_usd bigint, why string, at timestamp")
    found = releases.judged_prices(frame)
    assert found.count() == len(rows) and found.filter("NOT (reason <=> why)").count() == 0
    month = releases.monthly_series(found.filter("reason IS NULL")).filter("month = '2024-01'").collect()
    assert [tuple(r) for r in month] == [("m", "LA", "2024-01", 2_750_000.0, 500_000, 5_000_000, 2)]


def test_a_second_audit_finds_nothing(spark, data_dir):
    base, store = os.path.join(data_dir, "sf0.01"), _store(spark)
    log = read_table(spark, base, "quality_audit")
    new = jobs.audit_pending_runs(spark, base, store=store).toPandas()
    known = {r.run_id for r in log.filter("check_name IN ('null_price_check', 'out_of_range_check')").collect()}
    written = {r.run_id for r in read_table(spark, base, "price_writes", ["run_id"]).distinct().collect()}
    assert set(new.run_id) == written - known and len(new)
    first = log.agg(F.max("log_id")).first()[0] + 1
    assert sorted(new.log_id) == list(range(first, first + len(new)))
    assert store.read("quality_audit").count() == log.count() + len(new)
    assert jobs.audit_pending_runs(spark, base, store=store).count() == 0
    assert store.read("quality_audit").count() == log.count() + len(new)
    again = jobs.audit_pending_runs(spark, base, [new.run_id[0]], store)  # named runs are audited anew
    assert {r.run_id for r in again.collect()} == {new.run_id[0]}


def test_many_pending_runs_do_not_bring_the_writes_of_a_run_into_one_task(spark, data_dir, monkeypatch):
    base = os.path.join(data_dir, "sf0.01")
    columns = ["log_id", "run_id", "model", "area", "check_name", "records_checked", "records_failed", "severity"]
    few = jobs.audit_pending_runs(spark, base, store=_store(spark)).select(*columns)
    plans, run_checks = [], jobs.Q.run_checks

    def seen(stored, *args):
        plans.append(stored._jdf.queryExecution().executedPlan().toString())
        return run_checks(stored, *args)

    monkeypatch.setattr(jobs.Q, "run_checks", seen)
    spark.conf.set("truthgauge.broadcast.maxRows", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        many = jobs.audit_pending_runs(spark, base, store=_store(spark)).select(*columns)
        assert sorted(map(str, many.collect())) == sorted(map(str, few.collect()))
    finally:
        spark.conf.unset("truthgauge.broadcast.maxRows")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffles = re.findall(r"hashpartitioning\((.*?), \d+\)", plans[0])
    assert shuffles and all("month" in keys for keys in shuffles)


def test_revisions(spark, data_dir):
    at = [datetime(2025, 1, d) for d in (1, 2)]
    stored = spark.createDataFrame([
        (1, "2024-01", "LA", Decimal(100), "s", at[0]), (2, "2024-02", "LA", Decimal(100), "s", at[0]),
        (3, "2024-03", "LA", Decimal(300), "s", at[0]), (4, "2024-03", "LA", Decimal(100), "s", at[1])],
        "id bigint, month string, area string, actual_price_usd decimal(12,2), data_source string, loaded_at timestamp")
    new = spark.createDataFrame([("2024-01", "LA", Decimal(100)), ("2024-03", "LA", Decimal("90.5")), ("2024-03", "la", Decimal(7))],
                                "month string, area string, actual_price_usd decimal(12,2)")
    assert sorted(tuple(r)[:3] + (r.difference,) for r in actuals.revisions(new, stored).collect()) == [
        ("2024-02", "LA", "removed", None), ("2024-03", "LA", "revised", Decimal("-9.50")), ("2024-03", "la", "added", None)]
    base, store = os.path.join(data_dir, "sf0.01"), _store(spark)
    assert actuals.actuals_revisions(spark, base).count() > 0
    jobs.load_actuals(spark, base, store)
    sheet = actuals.validated_actuals(read_table(spark, base, "actuals_wide"))
    assert actuals.revisions(sheet, store.read("actual_prices")).count() == 0


def _errors(spark, rows):
    """Error report rows from (model, area, month, generated, actual)."""
    return spark.createDataFrame([(m, a, t, float(p), float(x), abs(float(p) - x)) for m, a, t, p, x in rows],
                                 "model string, area string, month string, avg_price double, actual_price_usd double, abs_error double")


@pytest.fixture(scope="module")
def few_matches(spark):
    """Six predictions: a NULL model, a NULL price, a zero actual, two models with equal
    errors and no second quarter."""
    rows = [("r1", "LA", "2023-01", "a", 90, 100), ("r1", "LA", "2023-02", "a", None, 200), ("r2", "LA", "2023-07", "a", 220, 200),
            ("r3", "LA", "2023-01", "b", 110, 100), ("r4", "LA", "2023-01", None, 150, 100), ("r5", "LA", "2023-03", "b", 50, 0)]
    return spark.createDataFrame([(*r[:5], Decimal(r[5])) for r in rows],
                                 "run_id string, area string, month string, model string, price_usd bigint, actual_price_usd decimal(12,2)")


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=lambda t: [(v is not None, v) for v in t])


def test_monthly_accuracy_by_hand(few_matches):
    assert _rows(prices.monthly_accuracy(few_matches), "model", "month", "avg_llm_price", "price_difference", "percent_error", "abs_pct_error") == [
        (None, "2023-01", 150.0, -50.0, -50.0, 50.0),
        ("a", "2023-01", 90.0, 10.0, 10.0, 10.0), ("a", "2023-02", None, None, None, None), ("a", "2023-07", 220.0, -20.0, -10.0, 10.0),
        ("b", "2023-01", 110.0, -10.0, -10.0, 10.0), ("b", "2023-03", 50.0, -50.0, None, None)]


def test_leaderboard_by_hand(few_matches):
    assert _rows(prices.model_leaderboard(few_matches), "model", "total_runs", "total_predictions", "overall_mape_pct",
                 "avg_bias_dollars", "bias_direction", "accuracy_rank") == [
        (None, 1, 1, 50.0, -50.0, "LLM_OVERSHOOTS", 3),
        ("a", 2, 3, 10.0, -5.0, "LLM_OVERSHOOTS", 1), ("b", 2, 2, 10.0, -30.0, "LLM_OVERSHOOTS", 1)]


def test_quarterly_trend_by_hand(few_matches):
    found = _rows(prices.quarterly_trend(few_matches.filter("model = 'a'")), "yr", "qtr", "avg_actual", "avg_llm",
                  "quarterly_price_diff", "actual_qoq_growth_pct", "llm_qoq_growth_pct")
    assert found == [("2023", 1, 150.0, 90.0, 60.0, None, None), ("2023", 3, 200.0, 220.0, -20.0, 33.33, 144.44)]


def test_variance_suppression_by_hand(few_matches):
    found = _rows(prices.variance_suppression(few_matches.filter("model = 'a' AND price_usd IS NOT NULL")), "actual_stddev",
                  "llm_stddev", "actual_avg", "llm_avg", "variance_suppression_ratio", "smoothing_label")
    assert found == [(50.0, 65.0, 150.0, 155.0, -0.3, "LOW_SMOOTHING")]


def test_run_quality_by_hand(spark):
    rows = [("r", f"2023-{m:02d}", "LA", "a", p) for m, p in enumerate([None, 99_999, 100_000, 5_000_000, 5_000_001], 1)]
    stored = spark.createDataFrame(rows, "run_id string, month string, area string, model string, price_usd bigint")
    assert [tuple(r) for r in prices.run_quality(stored).collect()] == [("r", "a", "LA", 5, 1, 2, 2, 40.0, "FAIL")]


def test_seasonal_and_annual_reports_by_hand(few_matches):
    assert _rows(prices.seasonal_bias(few_matches.filter("month = '2023-01'")), "model", "month_name", "avg_bias_dollars",
                 "avg_abs_pct_error", "observations") == [
        (None, "January", -50.0, 50.0, 1), ("a", "January", 10.0, 10.0, 1), ("b", "January", -10.0, 10.0, 1)]
    assert _rows(prices.annual_summary(few_matches), "model", "year", "avg_actual_price", "avg_llm_price", "avg_bias_dollars",
                 "annual_mape_pct", "months_covered") == [
        (None, "2023", 100.0, 150.0, -50.0, 50.0, 1), ("a", "2023", 167.0, 155.0, -5.0, 10.0, 3),
        ("b", "2023", 50.0, 80.0, -30.0, 10.0, 2)]

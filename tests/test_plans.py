"""Physical plan checks of the reports: built-in expressions only (Python runs
only for the Kolmogorov p-values), no cartesian products, and scans that read
only the columns the report needs."""

import contextlib
import io
import os

import pytest

from truthgauge.cli import reports

# Reports that write tables or run streams are checked by their own tests.
WRITERS = {"upsert_prices", "publish_kpi_views", "kpi_report_job", "review_evaluation_job", "create_tables",
           "stream_price_ingest", "stream_review_ingest", "stream_run_quality", "stream_daily_ratings",
           "load_actuals", "ingest_price_responses", "ingest_review_responses", "audit_run_quality",
           "migrate_audit_table"}
PYTHON_ALLOWED = {"ks_standard_normal", "ks_standardized", "error_normality_report"}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def plans(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    return {name: _plan(fn(spark, base)) for name, fn in reports().items() if name not in WRITERS}


def test_no_row_at_a_time_python(plans):
    assert not [n for n, p in plans.items() if "BatchEvalPython" in p]


def test_python_only_for_kolmogorov(plans):
    assert {n for n, p in plans.items() if "ArrowEvalPython" in p or "MapInPandas" in p} <= PYTHON_ALLOWED


def test_no_cartesian_products(plans):
    bad = [n for n, p in plans.items() if "CartesianProduct" in p or "BroadcastNestedLoopJoin" in p]
    assert not bad


def test_price_reports_prune_unused_columns(plans):
    for name, plan in plans.items():
        for line in plan.splitlines():
            if "ReadSchema" in line and "source_used" in line:
                pytest.fail(f"{name} reads the endpoint columns of the write log")

"""General operators on rows the tests build, odd rows included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from truthgauge.functions.ratings import critic_score_rescaled
from truthgauge.operators import frames
from truthgauge.plans import audit, critics, generation


def test_sort_and_first_rows(spark):
    df = spark.createDataFrame([(1, None), (2, 3.0), (3, 1.0), (4, 3.0)], "id int, v double")
    assert [r.id for r in frames.sort_report(df, [("v", False), "id"]).collect()] == [2, 4, 3, 1]
    assert [r.id for r in frames.first_rows(df, ["v", "id"], 2).collect()] == [3, 2]


def test_union_distinct_and_counts(spark):
    a = spark.createDataFrame([("x", 1)], "k string, v int")
    b = spark.createDataFrame([("x",), (None,), ("y",)], "k string")
    u = frames.union_batches(a, b)
    assert u.count() == 4 and u.filter("v IS NULL").count() == 3
    assert [r.k for r in frames.distinct_values(u, "k").collect()] == [None, "x", "y"]
    assert [(r.k, r["count"]) for r in frames.value_counts(u, "k").collect()] == [("x", 2), ("y", 1)]


def test_first_per_key(spark):
    df = spark.createDataFrame([("a", 3, "late"), ("a", 1, "first"), ("b", 2, "only"), (None, 5, "n1"),
                                (None, 4, "n0")], "k string, seq int, v string")
    out = {r.k: r.v for r in frames.first_per_key(df.repartition(3), ["k"], ["seq"]).collect()}
    assert out == {"a": "first", "b": "only", None: "n0"}


def test_rank_growth_and_calendar(spark):
    df = spark.createDataFrame([("m", "2023-01", 100.0), ("m", "2023-02", 110.0), ("m", "2023-03", 0.0),
                                ("m", "2023-04", 5.0), ("m", "2023-13", None)], "g string, month string, v double")
    g = {r.month: r.v_growth_pct for r in frames.period_growth(df, "v", ["g"], ["month"]).collect()}
    assert g["2023-01"] is None and g["2023-02"] == pytest.approx(10.0)
    assert g["2023-03"] == pytest.approx(-100.0) and g["2023-04"] is None
    parts = {r.month: (r.year, r.month_num, r.month_start) for r in frames.calendar_parts(df).collect()}
    assert parts["2023-02"] == (2023, 2, dt.date(2023, 2, 1)) and parts["2023-13"] == (None, None, None)
    ranked = frames.rank_by(spark.createDataFrame([("a", 2.0), ("b", None), ("c", 2.0), ("d", 1.0)],
                                                  "m string, x double"), "x")
    assert {r.m: r["rank"] for r in ranked.collect()} == {"b": 1, "d": 2, "a": 3, "c": 3}
    assert frames.filter_period(df, "2023-02", "2023-03").count() == 2


def test_error_columns(spark):
    df = spark.createDataFrame([(110.0, 100.0), (90.0, 0.0), (None, 5.0)], "p double, a double")
    out = frames.error_columns(df, "p", "a").collect()
    assert (out[0].error, out[0].abs_error, out[0].pct_error) == (10.0, 10.0, 10.0)
    assert out[1].pct_error is None and out[2].error is None


def test_migrate_table(spark):
    df = spark.createDataFrame([(1, 2147483647, "m")], "log_id bigint, run_id int, model string")
    out = frames.migrate_table(df, {"model": "version"}, {"run_id": "string"})
    assert out.columns == ["log_id", "run_id", "version"] and out.collect()[0].run_id == "2147483647"


def test_log_quality_checks(spark):
    checks = spark.createDataFrame([("r2", "m", "CA", "null_price_check", 0, 0, None),
                                    ("r1", None, "CA", "out_of_range_check", 20, 3, "critical")],
                                   "run_id string, model string, area string, check_name string, "
                                   "records_checked bigint, records_failed bigint, severity string")
    out = audit.log_quality_checks(checks, F.lit(101)).orderBy("log_id").collect()
    assert [r.log_id for r in out] == [101, 102] and out[0].run_id == "r1"
    assert float(out[0].failure_rate) == 0.15 and float(out[1].failure_rate) == 0.0
    assert out[1].severity == "info"


def test_critic_rescaled(spark):
    cases = [("3/4", 3.75), ("8/10", 4.0), ("5-Mar", 3.0), ("4", 4.0), ("B+", None), (None, None), ("3/0", None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    got = [r[0] for r in df.select(critic_score_rescaled(F.col("s"))).collect()]
    assert got == pytest.approx([c[1] for c in cases])


def test_normalize_and_stamp(spark):
    # Made-up parsed reply rows for the test.
    df = spark.createDataFrame([("765000.0", None, "2023-01", None), ("$765,000", "CA", "2023-02", "x" * 80)],
                               "price_usd string, area string, month string, source string")
    out = generation.stamp_run(generation.normalize_price_batch(df), dt.datetime(2026, 7, 1, 23, 51, 40),
                               "m", True).collect()
    assert out[0].price_usd == 765000 and out[0].area == "" and out[0].source == ""
    assert out[1].price_usd is None and len(out[1].source) == 64
    assert out[0].run_id == "20260701235140" and out[0].model == "m" and out[0].source_used


def test_read_review_csv(spark, tmp_path):
    path = tmp_path / "critics.csv"
    path.write_text('rotten_tomatoes_link,review_score,review_content\n/m/a,3/5,"Line one\nline ""two"""\n'
                    '/m/b,,plain\n')
    out = critics.read_review_csv(spark, str(path)).collect()
    assert [r.link for r in out] == ["/m/a", "/m/b"]
    assert out[0].review_content == 'Line one\nline "two"' and out[1].review_score is None


def test_replay_churn_matches_pandas(spark, data_dir):
    import os
    import pandas as pd
    from truthgauge.plans import price_reports
    base = os.path.join(data_dir, "odd")
    w = pd.read_parquet(os.path.join(base, "price_writes.parquet"), dtype_backend="numpy_nullable")
    w = w.sort_values(["inserted_at", "write_id"])
    expect = {}
    for run, g in w.groupby("run_id"):
        writes = keys = rewritten = changed = 0
        deltas = []
        for _, kg in g.groupby(["area", "month"], dropna=False):
            f, l = kg.price_usd.iloc[0], kg.price_usd.iloc[-1]
            n = kg.write_id.nunique()
            writes += n
            keys += 1
            rewritten += n > 1
            if (f is pd.NA) != (l is pd.NA) or (f is not pd.NA and l is not pd.NA and f != l):
                changed += 1
                if f is not pd.NA and l is not pd.NA:
                    deltas.append(abs(int(l) - int(f)))
        expect[run] = (writes, keys, rewritten, changed, sum(deltas) / len(deltas) if deltas else None)
    got = {r.run_id: (r.writes, r["keys"], r.rewritten_keys, r.changed_keys, r.mean_abs_change)
           for r in price_reports.run_replay_report(spark, base).collect()}
    assert got.keys() == expect.keys()
    for k in expect:
        assert got[k][:4] == expect[k][:4], k
        assert (got[k][4] is None and expect[k][4] is None) or got[k][4] == pytest.approx(expect[k][4])


def test_monthly_drift(spark):
    import datetime as dt
    from truthgauge.plans import reviews
    # Made-up reviews for the test.
    rows = [(1, "m", "4/5", dt.datetime(2025, 1, 3)), (2, "m", "2", dt.datetime(2025, 1, 9)),
            (3, "m", "great", dt.datetime(2025, 2, 1)), (4, "m", "5", dt.datetime(2025, 3, 1)),
            (5, "n", "1", dt.datetime(2025, 3, 1))]
    df = spark.createDataFrame(rows, "review_id bigint, model string, ratings string, inserted_at timestamp")
    out = {(r.model, r.month): r for r in reviews.monthly_drift(df).collect()}
    assert out[("m", "2025-01")].avg_rating == 3.0 and out[("m", "2025-01")].change is None
    assert ("m", "2025-02") not in out and out[("m", "2025-03")].change == 2.0
    assert out[("n", "2025-03")].rated == 1


def test_cli_lists_and_runs_reports(spark, data_dir, capsys):
    import os
    from truthgauge import cli
    names = cli.reports()
    assert "kpi_model_leaderboard" in names and "read_stream" not in names
    assert cli.main(["--list"]) == 0
    assert "kpi_model_leaderboard" in capsys.readouterr().out
    assert cli.main(["reviews_per_model", os.path.join(data_dir, "sf0.001"), "--master", "local[2]"]) == 0
    assert "reviews" in capsys.readouterr().out

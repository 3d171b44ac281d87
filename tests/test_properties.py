"""Properties on generated write logs: the quality counts add up, histogram
counts cover every value, and results do not depend on partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from truthgauge.operators import distribution as dist
from truthgauge.plans import prices

from .reference import diff, rows_of_spark

SCHEMA = ("write_id bigint, run_id string, month string, area string, model string, price_usd bigint, "
          "source string, source_used boolean, inserted_at timestamp")

prices_st = st.one_of(st.none(), st.sampled_from([0, -5, 12000, 99_999, 100_000, 5_000_000, 5_000_001]),
                      st.integers(100_000, 5_000_000))
write_st = st.tuples(st.sampled_from(["r1", "r2", "20231231000000"]), st.sampled_from(["2023-01", "2023-02", "2023-1"]),
                     st.sampled_from(["CA", "ca", None]), st.sampled_from(["m1", "m2", None]), prices_st,
                     st.integers(0, 3))


def _frame(spark, writes):
    base = dt.datetime(2024, 1, 1)
    rows = [(i, run, month, area, model, price, "", True, base + dt.timedelta(seconds=sec))
            for i, (run, month, area, model, price, sec) in enumerate(writes)]
    return spark.createDataFrame(rows, SCHEMA)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(write_st, min_size=1, max_size=40))
def test_quality_counts_add_up_and_ignore_partitioning(spark, writes):
    df = _frame(spark, writes)
    q = prices.run_quality(prices.stored_prices(df))
    for r in q.collect():
        assert r.null_prices + r.out_of_range + r.valid_records == r.total_records
        assert r.quality_gate in ("PASS", "WARN", "FAIL")
    shuffled = prices.run_quality(prices.stored_prices(df.repartition(5).orderBy(F.rand(1))))
    assert not diff(rows_of_spark(q), rows_of_spark(shuffled))
    stored = prices.stored_prices(df)
    again = prices.stored_prices(stored.unionByName(df))
    assert not diff(rows_of_spark(stored), rows_of_spark(again))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=60),
       st.integers(1, 25))
def test_histogram_counts_cover_values(spark, values, bins):
    df = spark.createDataFrame([("g", v) for v in values], "g string, x double")
    out = dist.histogram(df, "x", ["g"], bins=bins).collect()
    present = [v for v in values if v is not None]
    if not present:
        assert out == []
        return
    assert len(out) == bins
    assert sum(r["count"] for r in out) == len(present)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-5, 5), st.text(max_size=3)),
                min_size=1, max_size=30, unique_by=lambda t: t[1]))
def test_first_per_key_matches_pandas(spark, rows):
    import pandas as pd
    from truthgauge.operators.frames import first_per_key
    df = spark.createDataFrame(rows, "k string, seq int, v string").repartition(4)
    got = {(r.k, r.seq, r.v) for r in first_per_key(df, ["k"], ["seq"]).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "seq", "v"]).sort_values("seq")
    expect = {(None if pd.isna(k) else k, int(s), v)
              for k, s, v in pdf.groupby("k", dropna=False).head(1).itertuples(index=False)}
    assert got == expect

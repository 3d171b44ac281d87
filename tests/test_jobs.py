"""Stored-table jobs and streams: idempotent merges, snapshots, and streams that
end where the batch reports are."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from truthgauge.plans import jobs, prices, reviews
from truthgauge.sources.tables import SnapshotStore, read_table
from truthgauge.streaming import ingest as streams

from .reference import diff, rows_of_spark


def _store(spark):
    return SnapshotStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))


def _rows(df):
    return rows_of_spark(df)


def test_upsert_is_idempotent_and_snapshotted(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    writes = read_table(spark, base, "price_writes")
    store = _store(spark)
    v1 = jobs.merge_prices(store, writes)
    first = _rows(store.read("prices"))
    v2 = jobs.merge_prices(store, writes)
    assert v2 == v1 + 1
    assert not diff(first, _rows(store.read("prices")))
    # The earlier snapshot is untouched.
    old = spark.read.parquet(f"{store.table_dir('prices')}/v={v1}")
    assert not diff(first, _rows(old))


def test_upsert_is_independent_of_partitioning_and_order(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    writes = read_table(spark, base, "price_writes")
    a = prices.stored_prices(writes)
    b = prices.stored_prices(writes.repartition(13).orderBy(F.rand(5)))
    assert not diff(_rows(a), _rows(b))


def test_latest_write_rules(spark):
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1)
    t1 = dt.datetime(2024, 1, 2)
    # Made-up writes for the test: a replay, a same-second rewrite, a copy and a NULL area.
    rows = [
        (1, "r1", "2023-01", "CA", "m", 500000, "", True, t0),
        (2, "r1", "2023-01", "CA", "m", 510000, "", True, t1),
        (3, "r1", "2023-01", "CA", "m", 520000, "", True, t1),
        (3, "r1", "2023-01", "CA", "m", 520000, "", True, t1),
        (4, "r1", "2023-01", None, "m", 1, "", True, t0),
        (5, "r1", "2023-01", None, "m", 2, "", True, t0),
        (6, "r1", "2023-01", "ca", "m", 3, "", True, t0),
        (0, "r1", "2023-02", "CA", "m", None, None, None, t1),
        (9, "r1", "2023-02", "CA", "m", 7, None, None, t0),
    ]
    df = spark.createDataFrame(rows, "write_id bigint, run_id string, month string, area string, model string, "
                                     "price_usd bigint, source string, source_used boolean, inserted_at timestamp")
    out = {(r.area, r.month): r for r in prices.stored_prices(df).collect()}
    assert len(out) == 4
    assert out[("CA", "2023-01")].price_usd == 520000
    assert out[(None, "2023-01")].price_usd == 2
    assert out[("ca", "2023-01")].price_usd == 3
    assert out[("CA", "2023-02")].price_usd is None


def test_audit_rows(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    out = jobs.audit_run_quality(spark, base).toPandas()
    quality = prices.run_quality(prices.stored_prices(read_table(spark, base, "price_writes"))).toPandas()
    assert len(out) == 2 * len(quality)
    top = read_table(spark, base, "quality_audit").agg(F.max("log_id")).collect()[0][0]
    assert sorted(out.log_id) == list(range(top + 1, top + 1 + len(out)))
    crit = out[out.check_name == "out_of_range_check"]
    assert ((crit.records_failed > 0) == (crit.severity == "critical")).all()
    warn = out[out.check_name == "null_price_check"]
    assert ((warn.records_failed > 0) == (warn.severity == "warning")).all()
    # Log ids follow (run_id, model, area, check_name) order with NULLs first.
    ordered = out.sort_values("log_id")
    keys = [tuple((0, "") if v is None else (1, v) for v in t)
            for t in ordered[["run_id", "model", "area", "check_name"]].itertuples(index=False)]
    assert keys == sorted(keys)


def test_kpi_report_job_appends_audit_rows(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    store = _store(spark)
    appended = jobs.kpi_report_job(spark, base, store=store)
    n_stored = prices.run_quality(prices.stored_prices(read_table(spark, base, "price_writes"))).count()
    assert appended.count() == 2 * n_stored
    assert store.read("quality_audit").count() == read_table(spark, base, "quality_audit").count() + 2 * n_stored
    assert store.read("actual_prices").count() > 0
    assert "vw_kpi_model_leaderboard" in [t.name for t in spark.catalog.listTables()]


def test_stream_price_ingest_equals_batch_merge(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    got = streams.stream_price_ingest(spark, base)
    writes = read_table(spark, base, "price_writes")
    parsed = jobs.ingest_price_responses(spark, base).filter("status = 'ok'")
    both = (writes.select(*streams.STATE_COLUMNS, F.lit(0).alias("s"), F.col("write_id").alias("i"),
                          F.lit(0).cast("bigint").alias("j"))
            .unionByName(parsed.select(*streams.STATE_COLUMNS, F.lit(1).alias("s"), F.col("response_id").alias("i"),
                                       F.col("position").alias("j"))))
    from pyspark.sql import Window
    w = Window.partitionBy("run_id", "area", "month").orderBy(F.desc("inserted_at"), F.desc("s"), F.desc("i"),
                                                              F.desc("j"))
    expect = both.withColumn("rn", F.row_number().over(w)).filter("rn = 1").select(*streams.STATE_COLUMNS)
    assert not diff(_rows(got), _rows(expect))


def test_small_batches_of_price_replies_do_not_rewrite_the_table(spark, data_dir):
    """Eight batches and a stop before the merge; afterwards every reply counts once."""
    base = os.path.join(data_dir, "sf0.01")
    responses, requests, writes = (read_table(spark, base, t) for t in ("price_responses", "price_requests", "price_writes"))
    incoming, store = tempfile.mkdtemp(prefix="replies-", dir="/tmp"), _store(spark)
    checkpoint = tempfile.mkdtemp(prefix="ckpt-", dir="/tmp") + "/p"

    def run(store):
        stream = spark.readStream.schema(responses.schema).option("maxFilesPerTrigger", 1).parquet(incoming)
        streams.price_ingest(spark, stream, requests, writes, store, checkpoint)

    responses.repartition(8, "response_id").write.mode("append").parquet(incoming)
    stopped = _Stops(spark, store.root)
    stopped.writes = 8  # one append for each batch
    with pytest.raises(Exception, match="price_state"):
        run(stopped)
    assert not store.exists("price_state")
    current = _rows(streams.current_prices(store, writes).select(*streams.STATE_COLUMNS))
    run(store)
    run(store)  # nothing new: no further snapshot
    assert store.current_version("price_state") == 1
    expect = _rows(streams.stream_price_ingest(spark, base))
    assert not diff(current, expect)
    assert not diff(_rows(store.read("price_state").select(*streams.STATE_COLUMNS)), expect)
    assert store.read("price_replies").select("response_id").distinct().count() == responses.count()


def test_a_long_run_merges_price_replies_now_and_then(spark, data_dir, monkeypatch):
    base = os.path.join(data_dir, "sf0.001")
    responses, requests, writes = (read_table(spark, base, t) for t in ("price_responses", "price_requests", "price_writes"))
    incoming, store = tempfile.mkdtemp(prefix="replies-", dir="/tmp"), _store(spark)
    responses.repartition(4, "response_id").write.mode("append").parquet(incoming)
    monkeypatch.setattr(streams, "MERGE_SHARE", 0.05)
    stream = spark.readStream.schema(responses.schema).option("maxFilesPerTrigger", 1).parquet(incoming)
    streams.price_ingest(spark, stream, requests, writes, store, tempfile.mkdtemp(prefix="ckpt-", dir="/tmp") + "/p")
    assert store.current_version("price_state") > 1
    expect = streams.stream_price_ingest(spark, base)
    assert not diff(_rows(store.read("price_state").select(*streams.STATE_COLUMNS)), _rows(expect))


def test_stream_review_ingest_equals_batch(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    got = streams.stream_review_ingest(spark, base).drop("response_id")
    assert not diff(_rows(got), _rows(jobs.ingest_review_responses(spark, base)))


def test_streamed_reviews_reach_the_stored_reviews_once(spark, data_dir):
    """The stream stops before its first batch is in the stored reviews, and starts again."""
    base = os.path.join(data_dir, "sf0.001")
    responses, current = read_table(spark, base, "review_responses"), read_table(spark, base, "generated_reviews")
    incoming, store = tempfile.mkdtemp(prefix="replies-", dir="/tmp"), _store(spark)
    checkpoint = tempfile.mkdtemp(prefix="ckpt-", dir="/tmp") + "/r"

    def run(store):
        stream = spark.readStream.schema(responses.schema).option("maxFilesPerTrigger", 1).parquet(incoming)
        streams.review_ingest(spark, stream, current, store, checkpoint)

    responses.filter("response_id % 2 = 0").coalesce(1).write.mode("append").parquet(incoming)
    stopped = _Stops(spark, store.root)
    stopped.writes = 3
    with pytest.raises(Exception, match="generated_reviews"):
        run(stopped)
    responses.filter("response_id % 2 = 1").coalesce(1).write.mode("append").parquet(incoming)
    run(store)
    batch = _store(spark)
    jobs.append_review_replies(batch, responses, current)
    stored = store.read("generated_reviews")
    assert stored.count() == stored.select("review_id").distinct().count() > current.count()
    assert not diff(_rows(stored.drop("review_id")), _rows(batch.read("generated_reviews").drop("review_id")))


def test_review_append_skips_replayed_replies(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    store = _store(spark)
    responses = read_table(spark, base, "review_responses")
    current = read_table(spark, base, "generated_reviews")
    first = jobs.append_review_replies(store, responses, current).count()
    again = jobs.append_review_replies(store, responses, current).count()
    assert first > 0 and again == 0
    assert store.read("generated_reviews").count() == current.count() + first
    assert store.read("generated_reviews").select("review_id").distinct().count() == current.count() + first


def test_stream_daily_ratings_equals_batch(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    assert not diff(_rows(streams.stream_daily_ratings(spark, base)),
                    _rows(reviews.daily_average_rating(spark, base)))


def test_price_generation_job_with_stub_model(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    calls = {"n": 0}

    # Made-up model replies for the test: the primary endpoint is down for CA.
    def primary(row):
        if row["area"] == "CA":
            raise ConnectionError("down")
        return '[{"area": "%s", "month": "%s", "median_price_usd": "700000"}]' % (row["area"], row["first_month"])

    def fallback(row):
        return 'Sure: [{"area": "%s", "month": "%s", "median_price_usd": 650000}]' % (row["area"], row["last_month"])

    store = _store(spark)
    out = jobs.price_generation_job(spark, base, primary, fallback, store=store).toPandas()
    replies = store.read("price_responses").toPandas()
    requests = read_table(spark, base, "price_requests").toPandas()
    assert len(replies) == len(requests)
    assert set(replies[replies.endpoint == "fallback"].request_id) == set(requests[requests.area == "CA"].request_id)
    assert (out.price_usd.isin([700000, 650000])).all()
    assert not out.source_used[out.area == "CA"].any()


def test_run_quality_stream_survives_restart_and_many_batches(spark, data_dir):
    """Writes arrive as files in write_id order over several micro-batches; the
    stream is stopped and restarted from its checkpoint halfway."""
    import pandas as pd
    base = os.path.join(data_dir, "odd")
    writes = pd.read_parquet(os.path.join(base, "price_writes.parquet"), dtype_backend="numpy_nullable")
    writes = writes.sort_values("write_id")
    incoming = tempfile.mkdtemp(prefix="writes-", dir="/tmp")
    parts = [writes.iloc[k * len(writes) // 6:(k + 1) * len(writes) // 6] for k in range(6)]
    store = _store(spark)
    checkpoint = tempfile.mkdtemp(prefix="ckpt-", dir="/tmp") + "/q"
    schema = read_table(spark, base, "price_writes").schema

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(incoming)
        streams.run_quality_monitor(spark, stream, store, checkpoint)

    for k, part in enumerate(parts[:3]):
        part.to_parquet(os.path.join(incoming, f"part-{k}.parquet"))
    run()
    for k, part in enumerate(parts[3:], start=3):
        part.to_parquet(os.path.join(incoming, f"part-{k}.parquet"))
    run()
    got = streams.scorecards(streams.quality_counts(spark, store))
    expect = prices.run_quality(prices.stored_prices(read_table(spark, base, "price_writes")))
    assert not diff(_rows(got), _rows(expect))
    assert store.read("quality_commits").count() >= 6


def test_create_tables_reports_conformance(spark, data_dir):
    from truthgauge.plans import tables
    out = {r.table: r for r in tables.create_tables(spark, os.path.join(data_dir, "odd")).collect()}
    assert set(out) == {"price_writes", "actual_prices", "generated_reviews", "quality_audit"}
    assert all(r.version is not None for r in out.values())
    assert out["price_writes"].missing_columns == "" and out["price_writes"].delivered_rows > 0


def test_review_evaluation_job_stores_reports(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    store = _store(spark)
    profile = jobs.review_evaluation_job(spark, base, store=store)
    assert not diff(_rows(profile), _rows(reviews.review_model_report(spark, base)))
    for name in ("clean_ratings", "rating_outliers", "model_profile", "run_drift", "critic_validation"):
        assert store.exists(name)


def test_pivots(spark, data_dir):
    from truthgauge.plans import price_reports
    base = os.path.join(data_dir, "sf0.01")
    trend = price_reports.kpi_quarterly_trend(spark, base).filter("model IS NOT NULL").toPandas()
    piv = price_reports.quarterly_pivot(spark, base).toPandas()
    models = sorted(trend.model.unique())
    assert list(piv.columns) == ["yr", "qtr", *models, "avg_actual"]
    expect = trend.groupby(["yr", "qtr", "model"]).avg_llm.mean().round(0)
    for row in piv.itertuples(index=False):
        for m in models:
            v = row[piv.columns.get_loc(m)]
            e = expect.get((row.yr, row.qtr, m))
            assert (e is None and (v is None or v != v)) or v == pytest.approx(e)
    seas = price_reports.seasonal_pivot(spark, base)
    months = [c for c in seas.columns if c != "model"]
    order = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
             "October", "November", "December"]
    assert months == [m for m in order if m in months]


def test_price_reply_ingest_is_exactly_once(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    store = _store(spark)
    responses = read_table(spark, base, "price_responses")
    requests = read_table(spark, base, "price_requests")
    jobs.ingest_price_replies(store, responses, requests)
    writes_once = store.read("price_writes").count()
    replies_once = store.read("price_replies").count()
    prices_once = _rows(store.read("prices"))
    jobs.ingest_price_replies(store, responses, requests)
    assert store.read("price_writes").count() == writes_once
    assert store.read("price_replies").count() == replies_once
    assert not diff(prices_once, _rows(store.read("prices")))
    ok = jobs.ingest_price_responses(spark, base).filter("status = 'ok'").count()
    assert writes_once == ok
    ids = store.read("price_writes").select("write_id").distinct().count()
    assert ids == writes_once


class _Stops(SnapshotStore):
    """A store whose job is stopped after ``writes`` writes."""

    writes = 0

    def write(self, name, df):
        if self.writes == 0:
            raise InterruptedError(name)
        self.writes -= 1
        return super().write(name, df)

    def append(self, name, df):
        if not self.exists(name):
            return self.write(name, df)
        if self.writes == 0:
            raise InterruptedError(name)
        self.writes -= 1
        return super().append(name, df)


@pytest.mark.parametrize("kind", ["prices", "reviews"])
def test_ingestion_stopped_between_any_two_writes_loses_nothing(spark, data_dir, kind):
    base = os.path.join(data_dir, "sf0.001")
    read = lambda name: read_table(spark, base, name)

    def run(store):
        if kind == "prices":
            jobs.ingest_price_replies(store, read("price_responses").limit(40), read("price_requests"))
        else:
            jobs.append_review_replies(store, read("review_responses").limit(40), read("generated_reviews").limit(20))

    table = "prices" if kind == "prices" else "generated_reviews"
    clean = _store(spark)
    run(clean)
    for writes in range(3 if kind == "prices" else 4):
        store = _store(spark)
        stopped = _Stops(spark, store.root)
        stopped.writes = writes
        with pytest.raises(InterruptedError):
            run(stopped)
        run(store)
        assert not diff(_rows(clean.read(table)), _rows(store.read(table))), writes


@pytest.mark.parametrize("stopped", [False, True])
def test_replies_are_merged_into_prices_from_other_writes(spark, data_dir, stopped):
    base = os.path.join(data_dir, "sf0.001")
    writes, store = read_table(spark, base, "price_writes"), _store(spark)

    def run(store):
        jobs.ingest_price_replies(store, read_table(spark, base, "price_responses"), read_table(spark, base, "price_requests"))

    if stopped:  # The replies are logged, but not merged, before the other writes are.
        first = _Stops(spark, store.root)
        first.writes = 2
        with pytest.raises(InterruptedError):
            run(first)
    jobs.merge_prices(store, writes)
    before = store.read("prices").count()
    run(store)
    logged = store.read("price_writes").select(*writes.columns)
    if not stopped:
        assert logged.agg(F.min("write_id")).first()[0] > writes.agg(F.max("write_id")).first()[0]
    expect = prices.stored_prices(writes.unionByName(logged))
    assert expect.count() > before
    assert not diff(_rows(store.read("prices").select(*writes.columns)), _rows(expect))


def test_audit_of_one_run(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    run = read_table(spark, base, "price_writes").agg(F.max("run_id")).first()[0]
    store = _store(spark)
    rows = jobs.audit_run_quality(spark, base, [run], store).collect()
    assert rows and {r.run_id for r in rows} == {run}
    assert store.read("quality_audit").count() == read_table(spark, base, "quality_audit").count() + len(rows)

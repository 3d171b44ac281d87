"""End-to-end jobs that write the stored tables.

Each job writes to a ``SnapshotStore``: the stored price and actuals tables are
replaced by committing a new version (the version being read is never
overwritten); the write log, reviews and audit log are appended to.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..schemas import PRICE_WRITES
from ..operators.keys import is_small, materialize
from ..session import store_dir
from ..sources.tables import SnapshotStore, read_table
from . import actuals as A
from . import audit as Q
from . import critics as C
from . import generation as G
from . import prices as P
from . import reviews as R

log = logging.getLogger(__name__)


def fresh_store(spark: SparkSession, label: str) -> SnapshotStore:
    """A store in a new folder of the session's store directory."""
    return SnapshotStore(spark, f"{store_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}")


# ---------------------------------------------------------------- prices

def merge_prices(store: SnapshotStore, writes: DataFrame, table: str = "prices") -> int:
    """Merge a batch of price writes into the stored price table and commit the
    result as a new version. Replaying a merged batch gives the same rows."""
    batch = writes.select(*[F.col(f.name).cast(f.dataType) for f in PRICE_WRITES.fields])
    merged = batch if not store.exists(table) else store.read(table).unionByName(batch)
    return store.write(table, P.stored_prices(merged))


def upsert_prices(spark: SparkSession, base: str) -> DataFrame:
    """Merge the price write log into a new stored price table and read it back."""
    store = fresh_store(spark, "prices")
    merge_prices(store, read_table(spark, base, "price_writes"))
    return store.read("prices")


def _unseen(store: SnapshotStore, table: str, rows: DataFrame, key: str = "response_id") -> DataFrame:
    """Rows whose ``key`` is not yet in ``table`` (all rows when it does not exist)."""
    if not store.exists(table):
        return rows
    seen = store.read(table).select(key).filter(F.col(key).isNotNull()).distinct()
    return rows.join(seen, key, "left_anti")


def append_price_replies(store: SnapshotStore, responses: DataFrame, requests: DataFrame,
                         last_write_id: int = 0) -> DataFrame:
    """Parse replies, keep every reply with its status in 'price_replies' and append the
    'ok' rows to the write log with new write ids above ``last_write_id`` and all ids in
    the store's write log and prices.

    Each append skips the response ids its own table already holds, so a job restarted
    after a failure between the two writes ingests each reply once. Returns the parsed rows.
    """
    rows = materialize(G.price_reply_rows(responses, requests))
    store.append("price_replies", _unseen(store, "price_replies", rows))
    fresh = _unseen(store, "price_writes", rows)
    used = [G.max_id(store.read(t), "write_id") for t in ("price_writes", "prices") if store.exists(t)]
    start = F.greatest(F.lit(0), F.lit(last_write_id), *used)
    store.append("price_writes", G.to_price_writes(fresh, start + F.lit(1)))
    return rows


def ingest_price_replies(store: SnapshotStore, responses: DataFrame, requests: DataFrame) -> DataFrame:
    """``append_price_replies``, then merge the write log into the stored prices: all of
    it, because an earlier run may have failed before its merge and other writes with
    larger ids may have been merged since. Merging a write twice changes nothing."""
    rows = append_price_replies(store, responses, requests)
    merge_prices(store, store.read("price_writes"))
    return rows


def ingest_price_responses(spark: SparkSession, base: str, store: SnapshotStore | None = None) -> DataFrame:
    """Parse all price replies of ``base`` and append them to the write log; returns the parsed rows."""
    last = read_table(spark, base, "price_writes", ["write_id"]).agg(F.max("write_id")).first()[0] or 0
    return append_price_replies(store or fresh_store(spark, "price-replies"), read_table(spark, base, "price_responses"),
                                read_table(spark, base, "price_requests"), last)


def price_generation_job(spark: SparkSession, base: str, primary: Callable, fallback: Callable | None = None,
                         prompts: DataFrame | None = None,
                         store: SnapshotStore | None = None) -> DataFrame:
    """Prompts from the requests, model calls, raw replies stored once, parsing,
    typing, run stamping and the merge into the stored prices.

    ``prompts`` may replace the prompt rows built from ``price_requests`` (for
    instance with extra columns the model callables read).
    """
    store = store or fresh_store(spark, "generation")
    requests = read_table(spark, base, "price_requests")
    prompts = prompts if prompts is not None else G.price_prompt_rows(requests)
    extra = [c for c in prompts.columns if c not in ("request_id",)]
    replies = G.batch_generate(prompts, "request_id", primary, fallback, extra)
    if not store.exists("price_responses"):
        numbered = replies.withColumn("response_id", F.monotonically_increasing_id())
        store.write("price_responses", numbered.select(
            "response_id", F.col("prompt_id").alias("request_id"), "endpoint", "body", "received_at"))
    ingest_price_replies(store, store.read("price_responses"), requests)
    return store.read("prices")


# ---------------------------------------------------------------- KPI report

def publish_kpi_views(spark: SparkSession, base: str, store: SnapshotStore | None = None) -> DataFrame:
    """Register the seven KPI reports as temporary views over a stored snapshot of the
    prices, and list them with their columns and number of rows."""
    store = store or fresh_store(spark, "views")
    merge_prices(store, read_table(spark, base, "price_writes"))
    views = P.register_kpi_views(store.read("prices"), read_table(spark, base, "actual_prices"))
    rows = [(name, ", ".join(df.columns), df.count()) for name, df in views.items()]
    return spark.createDataFrame(rows, "view string, columns string, rows bigint")


def replace_actuals(store: SnapshotStore, wide: DataFrame) -> tuple[int, dict]:
    """Validate the sheet and commit it as the new stored actuals; returns the
    version and the row counts before and after validation."""
    obs = Observation("actuals")
    validated = A.validated_actuals(wide, observation=obs)
    version = store.write("actual_prices", A.stored_actuals(validated))
    counts = obs.get
    log.info("actuals: %s rows before validation, %s after", counts.get("rows_before"), counts.get("rows_after"))
    return version, counts


def load_actuals(spark: SparkSession, base: str, store: SnapshotStore | None = None) -> DataFrame:
    """Replace the stored actuals by the validated sheet of ``base`` and read them back."""
    store = store or fresh_store(spark, "actuals")
    replace_actuals(store, read_table(spark, base, "actuals_wide"))
    return store.read("actual_prices").select("month", "area", "actual_price_usd")


def append_checks(store: SnapshotStore, audit: DataFrame, stored: DataFrame,
                  run_ids: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """Check the stored prices of all runs, or of ``run_ids``, and append the audit rows
    in one write. The stored audit log starts as ``audit``. Returns the rows appended."""
    if not store.exists("quality_audit"):
        store.write("quality_audit", audit)
    first = Q.next_id(store.read("quality_audit"), "log_id")
    store.append("quality_audit", Q.run_checks(stored, first, F.current_timestamp(), run_ids))
    return store.read("quality_audit").filter(F.col("log_id") >= first)


def audit_run_quality(spark: SparkSession, base: str, run_ids: Sequence[str] | None = None,
                      store: SnapshotStore | None = None) -> DataFrame:
    """Audit the runs of ``base`` and append the checks to its audit log."""
    stored = P.stored_prices(read_table(spark, base, "price_writes"), ["model", "price_usd"])
    return append_checks(store or fresh_store(spark, "audit"), read_table(spark, base, "quality_audit"), stored, run_ids)


def audit_pending_runs(spark: SparkSession, base: str, run_ids: Sequence[str] | None = None,
                       store: SnapshotStore | None = None) -> DataFrame:
    """Audit the runs of ``base`` that the audit log doesn't know yet, or ``run_ids``, and
    append their checks to it; returns the new rows. Run again it finds nothing to do.

    While the new runs are few, writes of other runs are left out before the latest write
    of each key is looked for. Many new runs are picked from the counts per run instead:
    one run can hold a large share of all writes, and a shuffle of the writes by run would
    bring them into one task."""
    store = store or fresh_store(spark, "audit")
    log_table = store.read("quality_audit") if store.exists("quality_audit") else read_table(spark, base, "quality_audit")
    writes = read_table(spark, base, "price_writes")
    runs = run_ids
    if run_ids is None:
        audited = log_table.filter(F.col("check_name").isin(Q.RUN_CHECKS)).select("run_id")
        runs = materialize(writes.select("run_id").distinct().join(audited, "run_id", "left_anti"))
        if is_small(runs):
            writes, runs = writes.join(F.broadcast(runs), "run_id", "left_semi"), None
    return append_checks(store, log_table, P.stored_prices(writes, P.REPORT_COLUMNS), runs)


def migrate_audit_table(spark: SparkSession, base: str, store: SnapshotStore | None = None) -> DataFrame:
    """Replace the stored audit log (at first that of ``base``) by its migrated form."""
    store = store or fresh_store(spark, "migration")
    audit = store.read("quality_audit") if store.exists("quality_audit") else read_table(spark, base, "quality_audit")
    store.write("quality_audit", Q.migrated(audit))
    return store.read("quality_audit")


def kpi_report_job(spark: SparkSession, base: str, store: SnapshotStore | None = None,
                   run_ids: Sequence[str] | None = None) -> DataFrame:
    """Reload the actuals from the sheet, publish the KPI views over the stored prices
    and audit all runs or ``run_ids``. Returns the audit rows appended."""
    store = store or fresh_store(spark, "kpi")
    replace_actuals(store, read_table(spark, base, "actuals_wide"))
    stored = materialize(P.stored_prices(read_table(spark, base, "price_writes"), P.REPORT_COLUMNS))
    P.register_kpi_views(stored, store.read("actual_prices"))
    return append_checks(store, read_table(spark, base, "quality_audit"), stored, run_ids)


# ---------------------------------------------------------------- reviews

def review_evaluation_job(spark: SparkSession, base: str, store: SnapshotStore | None = None) -> DataFrame:
    """Clean ratings, flag outliers, profile each model, trace drift and compare
    with critic scores; every report is stored and the model profile returned."""
    store = store or fresh_store(spark, "reviews")
    reviews = read_table(spark, base, "generated_reviews")
    movies = read_table(spark, base, "movies")
    critics = read_table(spark, base, "critic_reviews")
    store.write("clean_ratings", R.classified(reviews))
    store.write("rating_outliers", R.iqr_outliers(reviews))
    store.write("model_profile", R.model_report(reviews))
    store.write("run_drift", R.drift(reviews))
    store.write("critic_validation", C.validation(reviews, movies, critics))
    return store.read("model_profile")


def append_review_replies(store: SnapshotStore, responses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Append parseable review replies to the stored reviews with new surrogate ids and
    quarantine the others with their raw text.

    Every table skips what it already holds, and rows that an earlier run logged in
    'review_ingest' but did not bring into the reviews are appended now. So a job
    restarted after any write appends each reply once. Returns the rows appended."""
    if not store.exists("generated_reviews"):
        store.write("generated_reviews", reviews)
    pending = _unseen(store, "review_ingest", responses)
    store.append("review_quarantine", _unseen(store, "review_quarantine", G.quarantined_reviews(pending)))
    current = store.read("generated_reviews")
    last = G.max_id(current, "review_id")
    if store.exists("review_ingest"):
        last = F.greatest(last, G.max_id(store.read("review_ingest"), "review_id"))
    store.append("review_ingest", G.review_reply_rows(pending, last))
    missing = materialize(store.read("review_ingest").join(current.select("review_id"), "review_id", "left_anti"))
    store.append("generated_reviews", missing.drop("response_id"))
    return missing


def ingest_review_responses(spark: SparkSession, base: str, store: SnapshotStore | None = None) -> DataFrame:
    """Append all review replies of ``base`` to its stored reviews; returns the new reviews."""
    rows = append_review_replies(store or fresh_store(spark, "review-replies"), read_table(spark, base, "review_responses"),
                                 read_table(spark, base, "generated_reviews"))
    return rows.drop("response_id")


def batch_generate(spark: SparkSession, base: str, primary: Callable, fallback: Callable | None = None,
                   prompts: DataFrame | None = None, store: SnapshotStore | None = None) -> DataFrame:
    """Call the model for every price prompt of ``base`` that has no stored reply yet, and
    store the raw replies."""
    store = store or fresh_store(spark, "replies")
    if prompts is None:
        prompts = G.price_prompt_rows(read_table(spark, base, "price_requests"))
    extra = [c for c in prompts.columns if c != "request_id"]
    if store.exists("raw_replies"):
        answered = store.read("raw_replies").select(F.col("prompt_id").alias("request_id")).distinct()
        prompts = prompts.join(answered, "request_id", "left_anti")
    store.append("raw_replies", G.batch_generate(prompts, "request_id", primary, fallback, extra))
    return store.read("raw_replies")

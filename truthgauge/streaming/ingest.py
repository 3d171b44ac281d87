"""Continuous ingestion and monitoring with Structured Streaming.

Every stream checkpoints its progress (offsets and state) in a folder of the
session's checkpoint directory, so a restarted query resumes where it stopped.
Micro-batches are applied with ``foreachBatch``: a batch appends to a log or commits
a new snapshot of the table it maintains, and merges are idempotent, so a batch that
is replayed after a failure changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rounding import half_up
from ..functions.times import utc_date

from ..operators.keys import join_null_safe, latest_per_key, materialize, small_side
from ..plans import generation as G
from ..plans import prices as P
from ..plans import reviews as R
from ..plans.jobs import append_review_replies
from ..session import ensure_checkpoint_dir, store_dir
from ..sources.tables import SnapshotStore, _fs, read_table, table_path

PRICE_ORDER = ["inserted_at", "_src", "_id1", "_id2"]
STATE_COLUMNS = ["run_id", "area", "month", "model", "price_usd", "source_used", "inserted_at"]

# The price table is written anew once the replies that wait for it reach this share of its rows.
MERGE_SHARE = 0.25


def read_stream(spark: SparkSession, base: str, name: str, max_files: int = 16) -> DataFrame:
    """Stream the files of table ``name`` under ``base`` as they arrive."""
    schema = read_table(spark, base, name).schema
    path = table_path(base, name)
    fs, hpath = _fs(spark, path)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now through ``handler(batch, epoch)`` and stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _paths(spark: SparkSession, label: str) -> tuple[SnapshotStore, str]:
    tag = uuid.uuid4().hex[:12]
    store = SnapshotStore(spark, f"{store_dir(spark)}/{label}-{tag}")
    checkpoint = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}-{tag}"
    return store, checkpoint


# ---------------------------------------------------------------- prices

def _ordered_writes(writes: DataFrame) -> DataFrame:
    return writes.select(*STATE_COLUMNS, F.lit(0).alias("_src"), F.col("write_id").alias("_id1"),
                         F.lit(0).cast("bigint").alias("_id2"))


def _ordered_replies(rows: DataFrame) -> DataFrame:
    ok = rows.filter(F.col("status") == "ok")
    return ok.select(*STATE_COLUMNS, F.lit(1).alias("_src"), F.col("response_id").alias("_id1"),
                     F.col("position").alias("_id2"))


def current_prices(store: SnapshotStore, writes: DataFrame) -> DataFrame:
    """The stored prices as of the last batch: the newest snapshot (before the first one,
    the write log) with all replies kept since. Merging a reply twice changes nothing."""
    rows = store.read("price_state") if store.exists("price_state") else _ordered_writes(writes)
    if store.exists("price_replies"):
        rows = rows.unionByName(_ordered_replies(store.read("price_replies")))
    return latest_per_key(rows, P.PRICE_KEY, PRICE_ORDER)


def price_ingest(spark: SparkSession, replies: DataFrame, requests: DataFrame, writes: DataFrame,
                 store: SnapshotStore, checkpoint: str) -> None:
    """Keep the stored price table current as price replies stream in.

    The table starts as the latest write per key of ``writes``; ingested rows rank
    after every existing write with the same time, then by (response_id, position).
    A batch appends its parsed replies (unparsed ones with their status) to
    'price_replies', and ``current_prices`` counts them from then on. They are merged
    into a new snapshot of 'price_state' when the run ends, and before that whenever
    they have grown by ``MERGE_SHARE`` of the table: rewriting the table for every
    batch would cost its whole size each time.
    """
    def merged() -> int:
        """Rows of 'price_replies' that the newest snapshot holds, -1 before the first."""
        return store.read("price_merges").agg(F.max("replies")).first()[0] if store.exists("price_merges") else -1

    def merge(least: float) -> None:
        logged = store.read("price_replies").count() if store.exists("price_replies") else 0
        if logged - merged() >= least:
            store.write("price_state", current_prices(store, writes))
            store.append("price_merges", spark.createDataFrame([(logged,)], "replies bigint"))

    def handle(batch: DataFrame, epoch: int) -> None:
        ids = small_side(batch.select("response_id", "request_id"))
        rows = G.price_reply_rows(batch, requests.join(ids, "request_id", "left_semi"))
        if store.exists("price_replies"):
            known = store.read("price_replies").select("response_id").join(ids, "response_id", "left_semi")
            rows = rows.join(known.distinct(), "response_id", "left_anti")
        store.append("price_replies", rows)
        table = store.read("price_state") if store.exists("price_state") else writes
        merge(max(1, MERGE_SHARE * table.count()))

    run_to_end(replies, handle, checkpoint)
    merge(1)


def stream_price_ingest(spark: SparkSession, base: str) -> DataFrame:
    store, checkpoint = _paths(spark, "stream-prices")
    price_ingest(spark, read_stream(spark, base, "price_responses"), read_table(spark, base, "price_requests"),
                 read_table(spark, base, "price_writes"), store, checkpoint)
    return store.read("price_state").select(*STATE_COLUMNS)


# ---------------------------------------------------------------- reviews

def review_ingest(spark: SparkSession, replies: DataFrame, reviews: DataFrame,
                  store: SnapshotStore, checkpoint: str) -> None:
    """Append parseable review replies to the stored 'generated_reviews', which start as
    ``reviews``, with new review ids, each reply once.

    Ids continue after the largest id stored so far; unparseable replies go to
    'review_quarantine' with their raw text.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        append_review_replies(store, batch, reviews)

    run_to_end(replies, handle, checkpoint)


def stream_review_ingest(spark: SparkSession, base: str) -> DataFrame:
    store, checkpoint = _paths(spark, "stream-reviews")
    review_ingest(spark, read_stream(spark, base, "review_responses"),
                  read_table(spark, base, "generated_reviews"), store, checkpoint)
    return store.read("review_ingest").select("response_id", "review_id", "run_id", "model", "movie_title",
                                              "ratings", "review_text", "inserted_at")


# ---------------------------------------------------------------- run quality

QUALITY_BUCKETS = 64


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def _committed(spark: SparkSession, store: SnapshotStore, df: DataFrame) -> DataFrame:
    """Rows of committed micro-batch attempts only (a failed attempt's rows are ignored)."""
    commits = store.read("quality_commits") if store.exists("quality_commits") else None
    if commits is None:
        return df.limit(0)
    return df.join(F.broadcast(commits), ["epoch", "attempt"], "left_semi")


def quality_counts(spark: SparkSession, store: SnapshotStore) -> DataFrame:
    """Current per-(run_id, model, area) counts: the sum of all committed deltas."""
    deltas = _committed(spark, store, spark.read.parquet(f"{store.root}/quality_deltas"))
    p = F.col("price_usd")
    sign = F.col("sign")
    g = deltas.groupBy("run_id", "model", "area").agg(
        F.sum(sign).alias("total_records"),
        F.sum(F.when(p.isNull(), sign).otherwise(0)).alias("null_prices"),
        F.sum(F.when((p < P.LOW_PRICE) | (p > P.HIGH_PRICE), sign).otherwise(0)).alias("out_of_range"),
        F.sum(F.when(p.between(P.LOW_PRICE, P.HIGH_PRICE), sign).otherwise(0)).alias("valid_records"))
    return g.filter(F.col("total_records") > 0).select(
        "run_id", "model", "area",
        *[F.col(c).cast("bigint") for c in ("total_records", "null_prices", "out_of_range", "valid_records")])


def scorecards(counts: DataFrame) -> DataFrame:
    rate = F.col("valid_records").cast("double") / F.col("total_records") * F.lit(100.0)
    return counts.select("run_id", "model", "area", "total_records", "null_prices", "out_of_range",
                         "valid_records", half_up(rate, 2).alias("validity_rate_pct"),
                         P.quality_gate(F.col("valid_records"), F.col("total_records")).alias("quality_gate"))


def run_quality_monitor(spark: SparkSession, writes: DataFrame, store: SnapshotStore,
                        checkpoint: str, buckets: int = QUALITY_BUCKETS) -> None:
    """Maintain the run quality scorecard over a stream of price writes.

    Per micro-batch, all on the JVM and in proportion to the batch:

    * the batch's latest write per (run_id, area, month) is compared with the
      key's previous winner, read from an append-only log of winners partitioned
      by a hash bucket of run_id (only the touched buckets are scanned);
    * a later write retracts the previous winner's counts (sign -1) from its
      (run_id, model, area) group and adds its own (sign +1), so a key that
      changes model moves group; copies and late writes change nothing;
    * new winners and signed deltas are appended, then the attempt is committed
      with a marker. Readers ignore uncommitted attempts and a replayed epoch that
      was committed is skipped, so every write counts exactly once.
    """
    winners_dir = f"{store.root}/write_winners"
    deltas_dir = f"{store.root}/quality_deltas"
    cols = [*P.PRICE_KEY, "model", "price_usd", "inserted_at", "write_id"]

    def handle(batch: DataFrame, epoch: int) -> None:
        if store.exists("quality_commits") and \
                store.read("quality_commits").filter(F.col("epoch") == epoch).count() > 0:
            return
        attempt = uuid.uuid4().hex
        bucket = F.pmod(F.xxhash64("run_id"), F.lit(buckets)).cast("int")
        latest = materialize(latest_per_key(batch.select(*cols), P.PRICE_KEY, ["inserted_at", "write_id"])
                             .withColumn("bucket", bucket))
        if _exists(spark, winners_dir):
            touched = [r[0] for r in latest.select("bucket").distinct().collect()]
            log = _committed(spark, store, spark.read.parquet(winners_dir)).filter(F.col("bucket").isin(touched))
            log = join_null_safe(log, latest.select(*P.PRICE_KEY), P.PRICE_KEY, "left_semi")
            prev = latest_per_key(log.select(*cols), P.PRICE_KEY, ["inserted_at", "write_id"]) \
                .select(*P.PRICE_KEY, *[F.col(c).alias("prev_" + c) for c in cols if c not in P.PRICE_KEY])
            both = join_null_safe(latest, prev, P.PRICE_KEY, "left")
        else:
            both = latest
            for c in cols:
                if c not in P.PRICE_KEY:
                    both = both.withColumn("prev_" + c, F.lit(None).cast(latest.schema[c].dataType))
        newer = both.filter(F.col("prev_inserted_at").isNull()
                            | (F.struct("inserted_at", "write_id") > F.struct("prev_inserted_at", "prev_write_id")))
        newer = materialize(newer)
        tag = [F.lit(epoch).cast("bigint").alias("epoch"), F.lit(attempt).alias("attempt")]
        added = newer.select("run_id", "model", "area", F.lit(1).cast("bigint").alias("sign"), "price_usd", *tag)
        retracted = newer.filter(F.col("prev_inserted_at").isNotNull()).select(
            "run_id", F.col("prev_model").alias("model"), "area", F.lit(-1).cast("bigint").alias("sign"),
            F.col("prev_price_usd").alias("price_usd"), *tag)
        added.unionByName(retracted).write.mode("append").parquet(deltas_dir)
        newer.select(*cols, "bucket", *tag).write.mode("append").partitionBy("bucket").parquet(winners_dir)
        store.append("quality_commits", spark.createDataFrame([(epoch, attempt)], "epoch bigint, attempt string"))

    run_to_end(writes, handle, checkpoint)


def stream_run_quality(spark: SparkSession, base: str) -> DataFrame:
    store, checkpoint = _paths(spark, "stream-quality")
    run_quality_monitor(spark, read_stream(spark, base, "price_writes"), store, checkpoint)
    return scorecards(quality_counts(spark, store))


# ---------------------------------------------------------------- daily ratings

def daily_ratings_monitor(spark: SparkSession, reviews: DataFrame, store: SnapshotStore,
                          checkpoint: str) -> None:
    """Daily mean rating maintained by a streaming aggregation.

    No watermark: back-dated reviews arrive weeks late and must update their own
    day, and the state is one row per day. The complete result is committed as a
    snapshot after every batch.
    """
    daily = R.with_rating(reviews).groupBy(utc_date(F.col("inserted_at")).alias("day")).agg(
        F.avg("rating").alias("avg_rating"), F.count("rating").cast("bigint").alias("rated"))

    def handle(batch: DataFrame, epoch: int) -> None:
        store.write("daily_ratings", batch)

    query = (daily.writeStream.outputMode("complete").foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def stream_daily_ratings(spark: SparkSession, base: str) -> DataFrame:
    store, checkpoint = _paths(spark, "stream-daily")
    daily_ratings_monitor(spark, read_stream(spark, base, "generated_reviews"), store, checkpoint)
    return store.read("daily_ratings")

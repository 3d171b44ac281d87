"""Release generated data for use, with every unfit row set aside and the reason for it:
prices as one monthly series per model and area, reviews as one clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.months import is_year_month
from ..operators.keys import materialize
from ..sources.tables import SnapshotStore, read_table
from . import prices as P
from . import reviews as R
from .jobs import fresh_store


def judged_prices(stored: DataFrame) -> DataFrame:
    """Stored prices with ``reason``: the first reason to reject the price, else NULL.

    missing_key (no model or area), malformed_month, null_price, out_of_range, and
    failed_run for prices of a run, model and area whose quality gate is FAIL.
    """
    failed = P.run_quality(stored).filter("quality_gate = 'FAIL'").select("run_id", "model", "area", F.lit(True).alias("_failed"))
    p = F.col("price_usd")
    blank = lambda c: F.coalesce(F.col(c), F.lit("")) == ""
    reason = (F.when(blank("model") | blank("area"), "missing_key")
              .when(~is_year_month(F.col("month")), "malformed_month")
              .when(p.isNull(), "null_price")
              .when((p < P.LOW_PRICE) | (p > P.HIGH_PRICE), "out_of_range")
              .when(F.col("_failed"), "failed_run"))
    # A price without model or area finds no gate here and needs none.
    return stored.join(failed, ["run_id", "model", "area"], "left").select(*stored.columns, reason.alias("reason"))


def monthly_series(released: DataFrame) -> DataFrame:
    """One row per (model, area, month): mean, lowest and highest released price and
    the number of runs."""
    return released.groupBy("model", "area", "month").agg(
        F.avg(F.col("price_usd").cast("double")).alias("price_usd"), F.min("price_usd").alias("min_price_usd"),
        F.max("price_usd").alias("max_price_usd"), F.count_distinct("run_id").alias("runs"))


def release_prices(store: SnapshotStore, writes: DataFrame) -> DataFrame:
    """Judge the latest write of every key once, store the released series in
    'price_series' and all other prices with their reason in 'price_quarantine'."""
    stored = materialize(P.stored_prices(writes))
    judged = materialize(judged_prices(stored))
    store.write("price_quarantine", judged.filter("reason IS NOT NULL"))
    store.write("price_series", monthly_series(judged.filter("reason IS NULL")))
    return store.read("price_series")


def release_price_series(spark: SparkSession, base: str, store: SnapshotStore | None = None) -> DataFrame:
    """Release the prices of the write log of ``base``; returns the released series."""
    return release_prices(store or fresh_store(spark, "release"), read_table(spark, base, "price_writes"))


REVIEW_COLUMNS = ["review_id", "run_id", "model", "link", "movie_title", "rating", "review_text", "inserted_at"]


def judged_reviews(reviews: DataFrame, movies: DataFrame) -> DataFrame:
    """Reviews with their rating, their film (``link`` and ``film``, the title's first
    catalogue row) and ``reason``: the first reason to reject the review, else NULL.

    unknown_film; the rating's category unless it is valid; no_text; and repeated for
    exact copies of a review with a smaller id.
    """
    films = movies.groupBy(R.title_key(F.col("movie_title")).alias("_key")).agg(
        F.min(F.struct("seq", "link", "movie_title")).alias("_film"))
    text = F.coalesce("review_text", F.lit(""))
    # NULLs are told apart from empty texts by a leading mark.
    same = F.sha2(F.to_json(F.array(*[F.concat(F.lit("="), c) for c in ("run_id", "model", "movie_title", "ratings", "review_text")])), 256)
    rows = R.with_rating(reviews).select("*", R.title_key(F.col("movie_title")).alias("_key"), same.alias("_same"))
    first = rows.groupBy("_same").agg(F.min("review_id").alias("_first"), F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
    category = R.rating_category(F.col("ratings"), F.col("rating"))
    reason = (F.when(F.col("_film").isNull(), "unknown_film").when(category != "valid", category)
              .when(~text.rlike("[^ \\t\\n\\r\\f\\x0B]"), "no_text").when(F.col("review_id") > F.col("_first"), "repeated"))
    return rows.join(films, "_key", "left").join(first, "_same", "left").select(
        *reviews.columns, "rating", F.col("_film.link").alias("link"), F.col("_film.movie_title").alias("film"), reason.alias("reason"))


def release_clean_reviews(store: SnapshotStore, reviews: DataFrame, movies: DataFrame) -> DataFrame:
    """Judge every review once, store the released ones in 'clean_reviews' under their
    catalogue title and all others with their reason in 'rejected_reviews'."""
    judged = materialize(judged_reviews(reviews, movies))
    store.write("rejected_reviews", judged.filter("reason IS NOT NULL").drop("link", "film"))
    store.write("clean_reviews", judged.filter("reason IS NULL").withColumn("movie_title", F.col("film")).select(*REVIEW_COLUMNS))
    return store.read("clean_reviews")


def release_reviews(spark: SparkSession, base: str, store: SnapshotStore | None = None) -> DataFrame:
    """Release the generated reviews of ``base``; returns the clean ones."""
    return release_clean_reviews(store or fresh_store(spark, "release"), read_table(spark, base, "generated_reviews"),
                                 read_table(spark, base, "movies"))

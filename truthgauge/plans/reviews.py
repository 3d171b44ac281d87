"""Generated movie reviews: rating cleaning, validation, profiles and drift.

A rating is the first unsigned number of the raw ``ratings`` text (see
``functions.ratings``). Statistics use the non-NULL ratings; out-of-scale values
(such as 8 from '8/10') are kept unless a report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.ratings import clean_rating, scale_mismatch
from ..functions.rounding import half_up
from ..functions.text import strip_ws
from ..functions.times import utc_date, utc_format
from ..operators import distribution as dist
from ..operators.ordering import global_position, trailing_mean
from ..sources.tables import read_table

SCALE_LO = 1.0
SCALE_HI = 5.0
DEFAULT_TITLE = "The Silent Harbor"
ORDER = ["inserted_at", "review_id"]


def with_rating(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("rating", clean_rating(F.col("ratings")))


def _out_of_scale(r: Column, lo: float = SCALE_LO, hi: float = SCALE_HI) -> Column:
    return (r < lo) | (r > hi)


def rating_category(ratings: Column, rating: Column) -> Column:
    """'non_numeric', 'scale_mismatch', 'out_of_range' or 'valid', first that applies."""
    return (F.when(rating.isNull(), F.lit("non_numeric"))
             .when(scale_mismatch(ratings), F.lit("scale_mismatch"))
             .when(_out_of_scale(rating), F.lit("out_of_range"))
             .otherwise(F.lit("valid")))


# ---------------------------------------------------------------- DataFrame reports

def cleaned(reviews: DataFrame) -> DataFrame:
    return with_rating(reviews).select("review_id", "model", "rating")


def out_of_scale(reviews: DataFrame, lo: float = SCALE_LO, hi: float = SCALE_HI) -> DataFrame:
    r = with_rating(reviews)
    return r.filter(_out_of_scale(F.col("rating"), lo, hi)) \
            .select("review_id", "model", "movie_title", "ratings", "rating")


def iqr_outliers(reviews: DataFrame, k: float = 1.5) -> DataFrame:
    """Reviews outside the quartile fences of all ratings. The quartiles are one
    global aggregate, used as scalar subqueries (computed once, then inlined)."""
    r = with_rating(reviews).filter(F.col("rating").isNotNull())
    q = r.agg(F.percentile("rating", [0.25, 0.75]).alias("_q"))
    q1 = q.select(F.col("_q")[0]).scalar()
    q3 = q.select(F.col("_q")[1]).scalar()
    lower = q1 - F.lit(k) * (q3 - q1)
    upper = q3 + F.lit(k) * (q3 - q1)
    return r.filter((F.col("rating") < lower) | (F.col("rating") > upper)) \
            .select("review_id", "model", "rating", q1.alias("q1"), q3.alias("q3"),
                    lower.alias("lower_fence"), upper.alias("upper_fence"))


def classified(reviews: DataFrame) -> DataFrame:
    r = with_rating(reviews)
    return r.select("review_id", "model", "ratings", "rating",
                    rating_category(F.col("ratings"), F.col("rating")).alias("category"))


def hallucination(reviews: DataFrame) -> DataFrame:
    c = classified(reviews)
    cat = F.col("category")
    g = c.groupBy("model").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        *[F.count_if(cat == k).alias(k) for k in ("non_numeric", "scale_mismatch", "out_of_range", "valid")],
        F.count_if(_out_of_scale(F.col("rating"))).alias("out_of_scale"))
    rate = half_up(F.col("out_of_scale").cast("double") / F.col("total_reviews") * F.lit(100.0), 2)
    return g.select("model", *[F.col(c).cast("bigint") for c in
                               ("total_reviews", "non_numeric", "scale_mismatch", "out_of_range",
                                "valid", "out_of_scale")],
                    rate.alias("hallucination_rate_pct"))


def per_model_counts(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("model").agg(F.count(F.lit(1)).cast("bigint").alias("reviews"))


def frequency(reviews: DataFrame) -> DataFrame:
    r = with_rating(reviews).filter(F.col("rating").isNotNull())
    return r.groupBy("rating").agg(F.count(F.lit(1)).cast("bigint").alias("reviews"))


def _rated(reviews: DataFrame) -> DataFrame:
    return with_rating(reviews).filter(F.col("rating").isNotNull())


def averages(reviews: DataFrame) -> DataFrame:
    return _rated(reviews).groupBy("model").agg(F.avg("rating").alias("avg_rating"),
                                                F.count(F.lit(1)).cast("bigint").alias("rated"))


def daily_averages(reviews: DataFrame) -> DataFrame:
    r = with_rating(reviews)
    return r.groupBy(utc_date(F.col("inserted_at")).alias("day")).agg(
        F.avg("rating").alias("avg_rating"), F.count("rating").cast("bigint").alias("rated"))


def variances(reviews: DataFrame) -> DataFrame:
    return _rated(reviews).groupBy("model").agg(F.count(F.lit(1)).cast("bigint").alias("rated"),
                                                F.var_samp("rating").alias("variance"))


def stability_score(sd: Column) -> Column:
    """1 / sd; positive infinity for a constant rater; NULL when sd is NULL."""
    return F.when(sd.isNull(), F.lit(None).cast("double")) \
            .when(sd == 0, F.lit(float("inf"))).otherwise(F.try_divide(F.lit(1.0), sd))


def stabilities(reviews: DataFrame) -> DataFrame:
    g = _rated(reviews).groupBy("model").agg(F.count(F.lit(1)).cast("bigint").alias("rated"),
                                             F.stddev_samp("rating").alias("sd"))
    return g.select("model", "rated", "sd", stability_score(F.col("sd")).alias("stability"))


def entropies(reviews: DataFrame) -> DataFrame:
    """Base-2 Shannon entropy of each model's rating values: counts per value are
    aggregated first (map-side), so only one row per (model, value) is shuffled."""
    per_value = _rated(reviews).groupBy("model", "rating").agg(F.count(F.lit(1)).alias("_c"))
    share = F.col("_c") / F.sum("_c").over(Window.partitionBy("model"))
    g = per_value.withColumn("_p", share).groupBy("model").agg(
        F.count(F.lit(1)).cast("bigint").alias("distinct_values"),
        (-F.sum(F.col("_p") * F.log2(F.col("_p")))).alias("_h"))
    return g.select("model", "distinct_values",
                    F.when(F.col("distinct_values") == 1, F.lit(0.0)).otherwise(F.col("_h")).alias("entropy"))


def model_report(reviews: DataFrame) -> DataFrame:
    r = with_rating(reviews)
    base = r.groupBy("model").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.count("rating").cast("bigint").alias("rated"),
        F.avg("rating").alias("avg_rating"),
        F.var_samp("rating").alias("variance"),
        F.stddev_samp("rating").alias("_sd"),
        F.count_if(_out_of_scale(F.col("rating"))).cast("bigint").alias("out_of_scale"))
    ent = entropies(reviews).select("model", "entropy")
    out = base.join(ent, base["model"].eqNullSafe(ent["model"]), "left").drop(ent["model"])
    rate = half_up(F.col("out_of_scale").cast("double") / F.col("reviews") * F.lit(100.0), 2)
    return out.select("model", "reviews", "rated", "avg_rating", "variance",
                      stability_score(F.col("_sd")).alias("stability"), "entropy", "out_of_scale",
                      rate.alias("hallucination_rate_pct"))


def word_counts(reviews: DataFrame, lo: int = 50, hi: int = 100) -> DataFrame:
    """Words are maximal runs of non-white-space characters."""
    t = reviews.filter(F.col("review_text").isNotNull())
    words = F.regexp_count(F.col("review_text"), F.lit(f"[^ \\t\\n\\r\\f\\x0B]+")).cast("bigint")
    return t.select("review_id", "model", words.alias("words")) \
            .withColumn("in_target", F.col("words").between(lo, hi))


def title_key(c: Column) -> Column:
    """Title compared without case or surrounding white space."""
    return F.lower(strip_ws(c))


def for_title(reviews: DataFrame, title: str) -> DataFrame:
    r = with_rating(reviews)
    want = F.lower(strip_ws(F.lit(title)))
    return r.filter(title_key(F.col("movie_title")) == want) \
            .select("review_id", "model", "movie_title", "rating", "inserted_at")


def order_index(reviews: DataFrame) -> DataFrame:
    """0-based position of every review in (inserted_at, review_id) order."""
    return global_position(reviews.select(*ORDER), ORDER, "position").select("review_id", "position")


def moving_average(reviews: DataFrame, width: int = 5) -> DataFrame:
    r = with_rating(reviews).select("review_id", "inserted_at", "rating")
    pos = global_position(r, ORDER, "_pos")
    return trailing_mean(pos, "rating", "_pos", width, "moving_avg") \
        .select("review_id", "inserted_at", "rating", "moving_avg")


def drift(reviews: DataFrame, width: int = 5) -> DataFrame:
    """Mean rating per run and its trailing mean over ``width`` runs in run_id order."""
    runs = _rated(reviews).groupBy("run_id").agg(F.avg("rating").alias("run_avg"))
    pos = global_position(runs, ["run_id"], "_pos")
    return trailing_mean(pos, "run_avg", "_pos", width, "drift_avg").select("run_id", "run_avg", "drift_avg")


def monthly_drift(reviews: DataFrame) -> DataFrame:
    """Per model and insert month ('YYYY-MM', UTC): mean rating, rated reviews and
    the change of the mean from the model's previous month with ratings."""
    r = _rated(reviews).withColumn("month", utc_format(F.col("inserted_at"), "yyyy-MM"))
    g = r.groupBy("model", "month").agg(F.avg("rating").alias("avg_rating"),
                                        F.count(F.lit(1)).cast("bigint").alias("rated"))
    prev = F.lag("avg_rating").over(Window.partitionBy("model").orderBy("month"))
    return g.withColumn("change", F.col("avg_rating") - prev)


# ---------------------------------------------------------------- over a table folder

def _reviews(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "generated_reviews")


def clean_ratings(spark: SparkSession, base: str) -> DataFrame:
    return cleaned(_reviews(spark, base))


def out_of_scale_ratings(spark: SparkSession, base: str) -> DataFrame:
    return out_of_scale(_reviews(spark, base))


def rating_iqr_outliers(spark: SparkSession, base: str) -> DataFrame:
    return iqr_outliers(_reviews(spark, base))


def classify_ratings(spark: SparkSession, base: str) -> DataFrame:
    return classified(_reviews(spark, base))


def hallucination_rate(spark: SparkSession, base: str) -> DataFrame:
    return hallucination(_reviews(spark, base))


def reviews_per_model(spark: SparkSession, base: str) -> DataFrame:
    return per_model_counts(_reviews(spark, base))


def rating_frequency(spark: SparkSession, base: str) -> DataFrame:
    return frequency(_reviews(spark, base))


def average_rating(spark: SparkSession, base: str) -> DataFrame:
    return averages(_reviews(spark, base))


def daily_average_rating(spark: SparkSession, base: str) -> DataFrame:
    return daily_averages(_reviews(spark, base))


def rating_variance(spark: SparkSession, base: str) -> DataFrame:
    return variances(_reviews(spark, base))


def rating_stability(spark: SparkSession, base: str) -> DataFrame:
    return stabilities(_reviews(spark, base))


def rating_entropy(spark: SparkSession, base: str) -> DataFrame:
    return entropies(_reviews(spark, base))


def review_model_report(spark: SparkSession, base: str) -> DataFrame:
    return model_report(_reviews(spark, base))


def review_word_counts(spark: SparkSession, base: str) -> DataFrame:
    return word_counts(_reviews(spark, base))


def title_reviews(spark: SparkSession, base: str, title: str = DEFAULT_TITLE) -> DataFrame:
    return for_title(_reviews(spark, base), title)


def review_order_index(spark: SparkSession, base: str) -> DataFrame:
    return order_index(_reviews(spark, base))


def rating_moving_average(spark: SparkSession, base: str) -> DataFrame:
    return moving_average(_reviews(spark, base))


def run_drift(spark: SparkSession, base: str) -> DataFrame:
    return drift(_reviews(spark, base))


def model_drift_by_month(spark: SparkSession, base: str) -> DataFrame:
    return monthly_drift(_reviews(spark, base))


def rating_histogram(spark: SparkSession, base: str) -> DataFrame:
    r = _rated(_reviews(spark, base)).select("rating")
    return dist.histogram(r, "rating", [], bins=10)


def rating_box_stats(spark: SparkSession, base: str) -> DataFrame:
    return dist.box_stats(_rated(_reviews(spark, base)), "rating", ["model"])


def approx_rating_quartiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    r = _rated(_reviews(spark, base))
    g = r.groupBy("model").agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                               F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return g.select("model", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"))

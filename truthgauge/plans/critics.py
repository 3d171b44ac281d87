"""Critic scores: resolve catalogue titles to film links, clean free-text scores
and compare generated ratings with critic scores per film."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ratings import clean_rating, critic_score_float, critic_score_rescaled, critic_score_text
from ..operators.ordering import group_position
from ..sources.tables import read_table
from .reviews import title_key, with_rating


def first_links(movies: DataFrame) -> DataFrame:
    """Per exact catalogue title: the link of its smallest seq, and its row count."""
    g = movies.groupBy("movie_title").agg(F.min_by("link", "seq").alias("link"),
                                          F.count(F.lit(1)).cast("bigint").alias("links"))
    return g


def score_texts(critics: DataFrame, rescale: bool = False) -> DataFrame:
    """Scores as 'number/5' text; with ``rescale`` also ``score_5``, the score
    converted to a 0-5 scale from its own denominator."""
    out = critics.select("seq", "link", "review_score",
                         critic_score_text(F.col("review_score")).alias("score_text"))
    if rescale:
        out = out.withColumn("score_5", critic_score_rescaled(F.col("review_score")))
    return out


def read_review_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue or critic-review CSV (quoted multi-line fields), naming the
    film id column ``link``."""
    df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
          .option("inferSchema", False).csv(path))
    return df.withColumnsRenamed({"rotten_tomatoes_link": "link"})


def score_floats(critics: DataFrame) -> DataFrame:
    s = critics.select("seq", "link", critic_score_float(F.col("review_score")).alias("critic_score"))
    return s.filter(F.col("critic_score").isNotNull())


def _critic_values(critics: DataFrame) -> DataFrame:
    """Critic reviews with a number in their score (the number of score_text)."""
    return critics.select("seq", "link", clean_rating(F.col("review_score")).alias("critic_score")) \
                  .filter(F.col("critic_score").isNotNull())


def _generated_values(reviews: DataFrame) -> DataFrame:
    return with_rating(reviews).filter(F.col("rating").isNotNull()) \
        .select("review_id", "inserted_at", title_key(F.col("movie_title")).alias("_key"), "rating") \
        .filter(F.col("_key").isNotNull())


def _titles(movies: DataFrame) -> DataFrame:
    return first_links(movies).select("movie_title", "link",
                                      title_key(F.col("movie_title")).alias("_key"))


def validation(reviews: DataFrame, movies: DataFrame, critics: DataFrame) -> DataFrame:
    """Per catalogue title: mean generated rating and mean critic score and their
    difference. Each side is aggregated before it meets the title table, one row
    per catalogue title, which the planner broadcasts while it is small."""
    titles = _titles(movies)
    gen = _generated_values(reviews).groupBy("_key").agg(
        F.avg("rating").alias("generated_mean"), F.count(F.lit(1)).cast("bigint").alias("generated_n"))
    crit = _critic_values(critics).groupBy("link").agg(
        F.avg("critic_score").alias("critic_mean"), F.count(F.lit(1)).cast("bigint").alias("critic_n"))
    out = crit.join(titles, "link").join(gen, "_key")
    return out.select("movie_title", "link", "generated_mean", "generated_n", "critic_mean",
                      "critic_n", (F.col("generated_mean") - F.col("critic_mean")).alias("delta"))


def agreement(reviews: DataFrame, movies: DataFrame, critics: DataFrame, within: float = 1.0) -> DataFrame:
    """Per catalogue title: the share of generated ratings at most ``within`` away from the
    mean critic score. A film's ratings are counted per value first, so a film with very
    many reviews sends few rows."""
    titles = _titles(movies)
    gen = _generated_values(reviews).groupBy("_key", "rating").agg(F.count(F.lit(1)).alias("_n"))
    crit = _critic_values(critics).groupBy("link").agg(F.avg("critic_score").alias("critic_mean"))
    near = F.abs(F.col("rating") - F.col("critic_mean")) <= within + 1e-9
    out = crit.join(titles, "link").join(gen, "_key").groupBy("movie_title", "link", "critic_mean").agg(
        F.sum("_n").alias("generated_n"), F.sum(F.when(near, F.col("_n")).otherwise(0)).alias("within_one"))
    return out.withColumn("agreement", F.col("within_one") / F.col("generated_n"))


def aligned(reviews: DataFrame, movies: DataFrame, critics: DataFrame) -> DataFrame:
    """Generated ratings and critic scores of each title paired by arrival position.

    Both sides are numbered in one pass: their values are stacked with a side tag
    (generated by title key in (inserted_at, review_id) order, critic by link in
    seq order) and positioned per (side, group) with range partitioning, so a
    film holding a large share of the reviews is spread over many tasks.
    """
    titles = _titles(movies)
    gen = _generated_values(reviews).select(
        F.lit("g").alias("_side"), F.col("_key").alias("_group"),
        F.unix_micros("inserted_at").alias("_o1"), F.col("review_id").alias("_o2"),
        F.col("rating").alias("_v"))
    crit = _critic_values(critics).select(
        F.lit("c").alias("_side"), F.col("link").alias("_group"), F.col("seq").alias("_o1"),
        F.lit(0).cast("bigint").alias("_o2"), F.col("critic_score").alias("_v"))
    pos = group_position(gen.unionByName(crit), ["_side", "_group"], ["_o1", "_o2"])
    gen_t = pos.filter(F.col("_side") == "g").join(titles.select(F.col("_key").alias("_group"), "movie_title"),
                                                   "_group") \
               .select("movie_title", "position", F.col("_v").alias("generated_rating"))
    crit_t = pos.filter(F.col("_side") == "c").join(titles.select(F.col("link").alias("_group"), "movie_title"),
                                                    "_group") \
                .select("movie_title", "position", F.col("_v").alias("critic_score"))
    return gen_t.join(crit_t, ["movie_title", "position"], "full") \
                .select("movie_title", F.col("position").cast("bigint"), "generated_rating", "critic_score")


# ---------------------------------------------------------------- over a table folder

def title_links(spark: SparkSession, base: str) -> DataFrame:
    return first_links(read_table(spark, base, "movies"))


def clean_critic_scores(spark: SparkSession, base: str) -> DataFrame:
    return score_texts(read_table(spark, base, "critic_reviews"))


def critic_scores_float(spark: SparkSession, base: str) -> DataFrame:
    return score_floats(read_table(spark, base, "critic_reviews"))


def critic_validation(spark: SparkSession, base: str) -> DataFrame:
    return validation(read_table(spark, base, "generated_reviews"), read_table(spark, base, "movies"),
                      read_table(spark, base, "critic_reviews"))


def align_entries(spark: SparkSession, base: str) -> DataFrame:
    return aligned(read_table(spark, base, "generated_reviews"), read_table(spark, base, "movies"),
                   read_table(spark, base, "critic_reviews"))


def critic_agreement(spark: SparkSession, base: str) -> DataFrame:
    return agreement(read_table(spark, base, "generated_reviews"), read_table(spark, base, "movies"),
                     read_table(spark, base, "critic_reviews"))

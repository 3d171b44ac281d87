"""Price reports over a table folder: each function reads ``price_writes`` and
``actual_prices`` from ``base`` and returns one report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import distribution as dist
from ..operators.keys import materialize
from ..sources.tables import read_table
from . import prices as P

SLICE_AREA = "Los Angeles"
SLICE_MODEL = "lynx-7b"
SLICE_YEAR = "2023"
PERIOD_START = "2023-01"
PERIOD_END = "2024-12"
ERROR_GROUP = ["model", "area"]


def _writes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "price_writes")


def _actual(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "actual_prices")


def _stored(spark: SparkSession, base: str) -> DataFrame:
    return P.stored_prices(_writes(spark, base), P.REPORT_COLUMNS)


def _matches(spark: SparkSession, base: str) -> DataFrame:
    return P.match_prices(_stored(spark, base), _actual(spark, base))


def match_actuals(spark: SparkSession, base: str) -> DataFrame:
    return _matches(spark, base)


def kpi_monthly_accuracy(spark: SparkSession, base: str) -> DataFrame:
    return P.monthly_accuracy(_matches(spark, base))


def kpi_model_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    return P.model_leaderboard(_matches(spark, base))


def kpi_quarterly_trend(spark: SparkSession, base: str) -> DataFrame:
    return P.quarterly_trend(_matches(spark, base))


def kpi_variance_suppression(spark: SparkSession, base: str) -> DataFrame:
    return P.variance_suppression(_matches(spark, base))


def kpi_run_quality(spark: SparkSession, base: str) -> DataFrame:
    return P.run_quality(_stored(spark, base))


def kpi_seasonal_bias(spark: SparkSession, base: str) -> DataFrame:
    return P.seasonal_bias(_matches(spark, base))


def kpi_annual_summary(spark: SparkSession, base: str) -> DataFrame:
    return P.annual_summary(_matches(spark, base))


def join_key_report(spark: SparkSession, base: str) -> DataFrame:
    return P.join_key_report(_stored(spark, base), _actual(spark, base))


def kpi_slice(spark: SparkSession, base: str, area: str = SLICE_AREA, model: str = SLICE_MODEL,
              year: str = SLICE_YEAR) -> DataFrame:
    return P.slice_kpi(kpi_monthly_accuracy(spark, base), area, model, year)


def price_error_report(spark: SparkSession, base: str) -> DataFrame:
    return P.price_errors(_stored(spark, base), _actual(spark, base))


def run_accuracy_report(spark: SparkSession, base: str) -> DataFrame:
    return P.run_accuracy(_stored(spark, base), _actual(spark, base))


def mape_summary(spark: SparkSession, base: str) -> DataFrame:
    return P.mape_stats(kpi_monthly_accuracy(spark, base))


def mean_errors(spark: SparkSession, base: str, start: str = PERIOD_START,
                end: str = PERIOD_END) -> DataFrame:
    return P.period_mean_errors(_stored(spark, base), _actual(spark, base), start, end)


def valid_price_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    stored = P.valid_only(_stored(spark, base))
    return P.model_leaderboard(P.match_prices(stored, _actual(spark, base)))


def price_long(spark: SparkSession, base: str) -> DataFrame:
    return P.long_prices(_matches(spark, base))


def market_volatility_ranking(spark: SparkSession, base: str) -> DataFrame:
    return P.volatility_ranking(_actual(spark, base))


def quarterly_pivot(spark: SparkSession, base: str) -> DataFrame:
    return P.quarterly_pivot(materialize(kpi_quarterly_trend(spark, base)))


def seasonal_pivot(spark: SparkSession, base: str) -> DataFrame:
    return P.seasonal_pivot(materialize(kpi_seasonal_bias(spark, base)))


def last_quarters(spark: SparkSession, base: str) -> DataFrame:
    return P.last_quarters(materialize(kpi_quarterly_trend(spark, base)))


def block_bias(spark: SparkSession, base: str, block_size: int = 20) -> DataFrame:
    return P.block_bias(kpi_monthly_accuracy(spark, base), block_size)


def quality_gate_counts(spark: SparkSession, base: str) -> DataFrame:
    return P.gate_counts(kpi_run_quality(spark, base))


def smoothing_label_counts(spark: SparkSession, base: str) -> DataFrame:
    return P.label_counts(kpi_variance_suppression(spark, base))


def price_model_scorecard(spark: SparkSession, base: str) -> DataFrame:
    stored = materialize(_stored(spark, base))
    matches = P.match_prices(stored, _actual(spark, base))
    return P.model_scorecard(P.model_leaderboard(matches), P.run_quality(stored),
                             P.variance_suppression(matches))


def run_scorecard(spark: SparkSession, base: str) -> DataFrame:
    stored = materialize(_stored(spark, base))
    return P.run_scorecard(P.run_quality(stored), P.run_accuracy(stored, _actual(spark, base)))


def approx_error_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return P.error_percentiles(_matches(spark, base))


def approx_distinct_runs(spark: SparkSession, base: str) -> DataFrame:
    return P.distinct_runs(_stored(spark, base))


def run_replay_report(spark: SparkSession, base: str) -> DataFrame:
    return P.replay_churn(_writes(spark, base))


# ---------------------------------------------------------------- error distributions

def _errors(spark: SparkSession, base: str) -> DataFrame:
    return price_error_report(spark, base).select("model", "area", "error")


def error_histogram(spark: SparkSession, base: str) -> DataFrame:
    return dist.histogram(_errors(spark, base), "error", ERROR_GROUP, bins=20)


def price_histogram_by_type(spark: SparkSession, base: str) -> DataFrame:
    long = price_long(spark, base).filter(F.col("model").isNotNull() & F.col("area").isNotNull())
    return dist.histogram_by_type(long, "price", ERROR_GROUP, "price_type",
                                  ["actual", "predicted"], bins=20)


def error_box_stats(spark: SparkSession, base: str) -> DataFrame:
    return dist.box_stats(_errors(spark, base), "error", ERROR_GROUP)


def error_kde(spark: SparkSession, base: str) -> DataFrame:
    return dist.kde(_errors(spark, base), "error", ERROR_GROUP, points=200)


def qq_points(spark: SparkSession, base: str) -> DataFrame:
    return dist.qq_points(_errors(spark, base), "error", ERROR_GROUP)


def shapiro_wilk(spark: SparkSession, base: str) -> DataFrame:
    return dist.shapiro_wilk(_errors(spark, base), "error", ERROR_GROUP)


def ks_standard_normal(spark: SparkSession, base: str) -> DataFrame:
    return dist.ks_normal(_errors(spark, base), "error", ERROR_GROUP, standardize=False)


def ks_standardized(spark: SparkSession, base: str) -> DataFrame:
    return dist.ks_normal(_errors(spark, base), "error", ERROR_GROUP, standardize=True)


def error_moments(spark: SparkSession, base: str) -> DataFrame:
    return dist.moments(_errors(spark, base), "error", ERROR_GROUP)


def error_normality_report(spark: SparkSession, base: str, start: str = PERIOD_START,
                           end: str = PERIOD_END) -> DataFrame:
    """Mean monthly error per (model, area) over the period with Shapiro-Wilk and
    standardised Kolmogorov-Smirnov tests of the monthly mean errors."""
    x = materialize(mean_errors(spark, base, start, end).select("model", "area", "mean_error"))
    base_stats = x.groupBy(*ERROR_GROUP).agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                                             F.avg("mean_error").alias("mean_error"))
    sw = dist.shapiro_wilk(x, "mean_error", ERROR_GROUP).select(
        *ERROR_GROUP, F.col("w").alias("sw_w"), F.col("p_value").alias("sw_p"))
    ks = dist.ks_normal(x, "mean_error", ERROR_GROUP, standardize=True).select(
        *ERROR_GROUP, F.col("d").alias("ks_d"), F.col("p_value").alias("ks_p"))
    return base_stats.join(sw, ERROR_GROUP).join(ks, ERROR_GROUP) \
        .select("model", "area", "n", "mean_error", "sw_w", "sw_p", "ks_d", "ks_p")

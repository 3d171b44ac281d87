"""Accuracy of generated house prices against actual prices.

The stored price table is the latest write per (run_id, area, month) of the
price write log. A *match* pairs a stored price with the actual price of the
same area and month (exact text on both keys). The KPI reports aggregate the
matches, so an actual is counted once per matching prediction.

Notation: ``a`` is the actual price, ``p`` the generated price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rounding import half_even, half_up
from ..operators.keys import join_null_safe, latest_per_key, materialize

PRICE_KEY = ["run_id", "area", "month"]
LOW_PRICE = 100_000
HIGH_PRICE = 5_000_000

# Full English month names, January first.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]


# ---------------------------------------------------------------- expressions

def _a() -> Column:
    return F.col("actual_price_usd").cast("double")


def _p() -> Column:
    return F.col("price_usd").cast("double")


def _ape() -> Column:
    """|a - p| / a * 100; NULL for a NULL price or a zero actual."""
    return F.try_divide(F.abs(_a() - _p()), _a()) * F.lit(100.0)


def bias_label(bias: Column) -> Column:
    return (F.when(bias > 0, F.lit("LLM_UNDERSHOOTS"))
             .when(bias < 0, F.lit("LLM_OVERSHOOTS"))
             .otherwise(F.lit("NEUTRAL")))


def _in_range(p: Column) -> Column:
    return p.between(LOW_PRICE, HIGH_PRICE)


# ---------------------------------------------------------------- building blocks

# Columns the reports read from the stored prices besides the key.
REPORT_COLUMNS = ["model", "price_usd"]


def stored_prices(writes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest write per (run_id, area, month): greatest inserted_at, then write_id.

    Copies delivered twice count once; NULL area is a key value of its own.
    ``columns`` limits the carried columns (the scan then reads only those);
    by default all columns are kept.
    """
    if columns is not None:
        writes = writes.select(*PRICE_KEY, "inserted_at", "write_id", *columns)
    return latest_per_key(writes, PRICE_KEY, ["inserted_at", "write_id"])


def match_prices(stored: DataFrame, actual: DataFrame) -> DataFrame:
    """Stored prices inner-joined to actual prices on exactly equal area and month.

    The actuals are one row per (month, area), a few hundred per region: Spark's
    planner broadcasts them when their size is under
    ``spark.sql.autoBroadcastJoinThreshold`` (and adaptive execution converts at
    run time), so the stored side is not shuffled for the join; a larger table
    falls back to a sort-merge join. Columns: run_id, area, month, model,
    price_usd, actual_price_usd.
    """
    act = actual.select("area", "month", "actual_price_usd")
    return stored.select("run_id", "area", "month", "model", "price_usd") \
                 .join(act, ["area", "month"], "inner") \
                 .select("run_id", "area", "month", "model", "price_usd", "actual_price_usd")


def valid_only(stored: DataFrame) -> DataFrame:
    """Non-NULL prices from 100,000 to 5,000,000 inclusive."""
    return stored.filter(F.col("price_usd").isNotNull() & _in_range(F.col("price_usd")))


# ---------------------------------------------------------------- KPI reports

def monthly_accuracy(matches: DataFrame) -> DataFrame:
    """Per (area, month, model): mean generated price against the actual price."""
    g = matches.groupBy("area", "month", "actual_price_usd", "model").agg(
        F.avg(_p()).alias("_avg"), F.count(F.lit(1)).alias("llm_sample_count"))
    diff = _a() - F.col("_avg")
    pct = F.try_divide(diff, _a()) * F.lit(100.0)
    return g.select("area", "month", "actual_price_usd", "model",
                    half_up(F.col("_avg"), 2).alias("avg_llm_price"),
                    half_up(diff, 2).alias("price_difference"),
                    half_up(pct, 2).alias("percent_error"),
                    half_up(F.abs(pct), 2).alias("abs_pct_error"),
                    F.col("llm_sample_count").cast("bigint"))


def model_leaderboard(matches: DataFrame) -> DataFrame:
    """Per model: runs, predictions, MAPE, mean bias, bias direction and rank.

    The rank runs over one row per model, so its single-partition window is tiny.
    """
    g = matches.groupBy("model").agg(
        F.countDistinct("run_id").alias("total_runs"),
        F.count(F.lit(1)).alias("total_predictions"),
        F.avg(_ape()).alias("_mape"),
        F.avg(_a() - _p()).alias("_bias"))
    rank = F.rank().over(Window.orderBy(F.col("_mape").asc_nulls_first()))
    return g.select("model", F.col("total_runs").cast("bigint"),
                    F.col("total_predictions").cast("bigint"),
                    half_up(F.col("_mape"), 2).alias("overall_mape_pct"),
                    half_up(F.col("_bias"), 0).alias("avg_bias_dollars"),
                    bias_label(F.col("_bias")).alias("bias_direction"),
                    rank.cast("int").alias("accuracy_rank"))


def _quarter(month: Column) -> Column:
    return ((F.substring(month, 6, 2).try_cast("int") - 1) / 3).cast("int") + 1


def quarterly_trend(matches: DataFrame) -> DataFrame:
    """Per (model, area, yr, qtr): rounded mean actual and generated prices, their
    gap, and growth over the previous present quarter of the same model and area."""
    g = matches.groupBy("model", "area", F.substring("month", 1, 4).alias("yr"),
                        _quarter(F.col("month")).alias("qtr")).agg(
        half_up(F.avg(_a()), 0).alias("avg_actual"),
        half_up(F.avg(_p()), 0).alias("avg_llm"))
    w = Window.partitionBy("model", "area").orderBy("yr", "qtr")

    def growth(c: str) -> Column:
        prev = F.lag(c).over(w)
        return half_up(F.try_divide(F.col(c) - prev, prev) * F.lit(100.0), 2)

    return g.select("model", "area", "yr", F.col("qtr").cast("int"), "avg_actual", "avg_llm",
                    (F.col("avg_actual") - F.col("avg_llm")).alias("quarterly_price_diff"),
                    growth("avg_actual").alias("actual_qoq_growth_pct"),
                    growth("avg_llm").alias("llm_qoq_growth_pct"))


def smoothing_label(ratio: Column) -> Column:
    return (F.when(ratio > 0.3, F.lit("HIGH_SMOOTHING"))
             .when(ratio > 0.1, F.lit("MODERATE_SMOOTHING"))
             .otherwise(F.lit("LOW_SMOOTHING")))


def variance_suppression(matches: DataFrame) -> DataFrame:
    """Per (model, area): population deviation and mean of actual and generated
    prices, their variation coefficients, and 1 - sd(p) / sd(a) with a label."""
    g = matches.groupBy("model", "area").agg(
        F.stddev_pop(_a()).alias("_sa"), F.stddev_pop(_p()).alias("_sp"),
        F.avg(_a()).alias("_ma"), F.avg(_p()).alias("_mp"))
    ratio = F.lit(1.0) - F.try_divide(F.col("_sp"), F.col("_sa"))
    return g.select("model", "area",
                    half_up(F.col("_sa"), 0).alias("actual_stddev"),
                    half_up(F.col("_sp"), 0).alias("llm_stddev"),
                    half_up(F.col("_ma"), 0).alias("actual_avg"),
                    half_up(F.col("_mp"), 0).alias("llm_avg"),
                    half_up(F.try_divide(F.col("_sa"), F.col("_ma")) * F.lit(100.0), 2).alias("actual_cv_pct"),
                    half_up(F.try_divide(F.col("_sp"), F.col("_mp")) * F.lit(100.0), 2).alias("llm_cv_pct"),
                    half_up(ratio, 4).alias("variance_suppression_ratio"),
                    smoothing_label(ratio).alias("smoothing_label"))


def quality_gate(valid: Column, total: Column) -> Column:
    """PASS from 95% valid, WARN from 80%, else FAIL (integer comparison)."""
    return (F.when(valid * 100 >= total * 95, F.lit("PASS"))
             .when(valid * 100 >= total * 80, F.lit("WARN"))
             .otherwise(F.lit("FAIL")))


def run_quality(stored: DataFrame) -> DataFrame:
    """Per (run_id, model, area) of the stored prices: NULL, out-of-range and
    valid counts, validity rate and quality gate."""
    p = F.col("price_usd")
    g = stored.groupBy("run_id", "model", "area").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(p.isNull()).alias("null_prices"),
        F.count_if((p < LOW_PRICE) | (p > HIGH_PRICE)).alias("out_of_range"),
        F.count_if(_in_range(p)).alias("valid_records"))
    rate = F.col("valid_records").cast("double") / F.col("total_records") * F.lit(100.0)
    return g.select("run_id", "model", "area",
                    *[F.col(c).cast("bigint") for c in
                      ("total_records", "null_prices", "out_of_range", "valid_records")],
                    half_up(rate, 2).alias("validity_rate_pct"),
                    quality_gate(F.col("valid_records"), F.col("total_records")).alias("quality_gate"))


def seasonal_bias(matches: DataFrame) -> DataFrame:
    """Per (model, area, calendar month): mean bias, mean absolute percentage
    error and observations."""
    month_num = F.substring("month", 6, 2).try_cast("int")
    g = matches.groupBy("model", "area", month_num.alias("month_num")).agg(
        F.avg(_a() - _p()).alias("_bias"), F.avg(_ape()).alias("_ape"),
        F.count(F.lit(1)).alias("observations"))
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return g.select("model", "area", F.col("month_num").cast("int"),
                    F.try_element_at(names, F.col("month_num")).alias("month_name"),
                    half_up(F.col("_bias"), 0).alias("avg_bias_dollars"),
                    half_up(F.col("_ape"), 2).alias("avg_abs_pct_error"),
                    F.col("observations").cast("bigint"))


def annual_summary(matches: DataFrame) -> DataFrame:
    """Per (model, area, year): mean actual and generated prices, bias, MAPE and
    distinct months covered."""
    g = matches.groupBy("model", "area", F.substring("month", 1, 4).alias("year")).agg(
        F.avg(_a()).alias("_a"), F.avg(_p()).alias("_p"), F.avg(_a() - _p()).alias("_b"),
        F.avg(_ape()).alias("_e"), F.countDistinct("month").alias("months_covered"))
    return g.select("model", "area", "year",
                    half_up(F.col("_a"), 0).alias("avg_actual_price"),
                    half_up(F.col("_p"), 0).alias("avg_llm_price"),
                    half_up(F.col("_b"), 0).alias("avg_bias_dollars"),
                    half_up(F.col("_e"), 2).alias("annual_mape_pct"),
                    F.col("months_covered").cast("bigint"))


KPI_VIEWS = {
    "vw_kpi_monthly_accuracy": monthly_accuracy,
    "vw_kpi_model_leaderboard": model_leaderboard,
    "vw_kpi_quarterly_trend": quarterly_trend,
    "vw_kpi_variance_suppression": variance_suppression,
    "vw_kpi_seasonal_bias": seasonal_bias,
    "vw_kpi_annual_summary": annual_summary,
}


def register_kpi_views(stored: DataFrame, actual: DataFrame) -> dict[str, DataFrame]:
    """Publish the seven KPI reports as temporary views under their view names."""
    matches = materialize(match_prices(stored, actual))  # six of the reports read them
    views = {name: fn(matches) for name, fn in KPI_VIEWS.items()}
    views["vw_kpi_run_quality"] = run_quality(stored)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


# ---------------------------------------------------------------- diagnostics and error series

def join_key_report(stored: DataFrame, actual: DataFrame) -> DataFrame:
    """For every area on either side: presence, distinct months per side and shared months."""
    gen_pairs = materialize(stored.select("area", "month").distinct())
    act_pairs = actual.select("area", "month").distinct()
    gen = gen_pairs.groupBy("area").agg(F.count(F.lit(1)).alias("generated_months"))
    act = act_pairs.groupBy("area").agg(F.count(F.lit(1)).alias("actual_months"))
    shared = gen_pairs.join(act_pairs, ["area", "month"]).groupBy("area") \
                      .agg(F.count(F.lit(1)).alias("shared_months"))
    sides = join_null_safe(gen.withColumn("in_generated", F.lit(True)),
                           act.withColumn("in_actual", F.lit(True)), ["area"], "full")
    out = join_null_safe(sides, shared, ["area"], "left")
    return out.select("area",
                      F.coalesce("in_generated", F.lit(False)).alias("in_generated"),
                      F.coalesce("in_actual", F.lit(False)).alias("in_actual"),
                      F.coalesce("generated_months", F.lit(0)).cast("bigint").alias("generated_months"),
                      F.coalesce("actual_months", F.lit(0)).cast("bigint").alias("actual_months"),
                      F.coalesce("shared_months", F.lit(0)).cast("bigint").alias("shared_months"))


def slice_kpi(report: DataFrame, area: str | None = None, model: str | None = None,
              year: str | None = None, run_id: str | None = None) -> DataFrame:
    """Rows of a KPI report that match every given filter. The report must have the
    columns that the given filters name (``month`` for a year)."""
    for column, value in (("area", area), ("model", model), ("run_id", run_id)):
        if value is not None:
            report = report.filter(F.col(column) == F.lit(value))
    return report if year is None else report.filter(F.col("month").startswith(F.lit(year)))


def monthly_average(stored: DataFrame) -> DataFrame:
    """Mean of the non-NULL prices per (model, area, month), over all runs; rows with
    NULL model or area are left out."""
    return stored.filter(F.col("model").isNotNull() & F.col("area").isNotNull()) \
                 .groupBy("model", "area", "month").agg(F.avg(_p()).alias("avg_price"))


def price_errors(stored: DataFrame, actual: DataFrame) -> DataFrame:
    """Per (model, area, month): mean generated price over all runs against the
    actual price, with signed (predicted - actual), absolute and percentage errors.

    Prices are averaged before the join, so the join sees one row per month.
    """
    avg = monthly_average(stored)
    act = actual.select("area", "month", _a().alias("actual_price_usd"))
    j = avg.join(act, ["area", "month"], "inner")
    err = F.col("avg_price") - F.col("actual_price_usd")
    return j.select("model", "area", "month",
                    F.substring("month", 1, 4).try_cast("int").alias("year"),
                    F.substring("month", 6, 2).try_cast("int").alias("month_num"),
                    "avg_price", "actual_price_usd", err.alias("error"),
                    F.abs(err).alias("abs_error"),
                    (F.try_divide(F.abs(err), F.col("actual_price_usd")) * F.lit(100.0)).alias("pct_error"))


def run_accuracy(stored: DataFrame, actual: DataFrame) -> DataFrame:
    """Per run: mean, median, maximum, minimum and count of row percentage errors."""
    m = match_prices(stored, actual).withColumn("_e", _ape())
    g = m.groupBy("run_id").agg(F.avg("_e").alias("mean_pct_error"),
                                F.median("_e").alias("median_pct_error"),
                                F.max("_e").alias("max_pct_error"),
                                F.min("_e").alias("min_pct_error"),
                                F.count("_e").alias("n_errors"))
    return g.select("run_id", F.col("mean_pct_error").cast("double"),
                    F.col("median_pct_error").cast("double"), "max_pct_error", "min_pct_error",
                    F.col("n_errors").cast("bigint"))


def mape_stats(monthly: DataFrame) -> DataFrame:
    """Per model: mean, median and maximum of the rounded monthly abs_pct_error."""
    g = monthly.filter(F.col("model").isNotNull()).groupBy("model").agg(
        F.avg("abs_pct_error").alias("_mean"), F.median("abs_pct_error").alias("_median"),
        F.max("abs_pct_error").alias("max_abs_pct_error"))
    return g.select("model", half_even(F.col("_mean"), 2).alias("mean_abs_pct_error"),
                    half_even(F.col("_median"), 2).alias("median_abs_pct_error"),
                    "max_abs_pct_error")


def period_mean_errors(stored: DataFrame, actual: DataFrame, start: str, end: str) -> DataFrame:
    """Per (model, area, month) in [start, end]: mean of predicted - actual and n."""
    s = stored.filter(F.col("price_usd").isNotNull() & F.col("model").isNotNull()
                      & F.col("area").isNotNull()
                      & (F.col("month") >= F.lit(start)) & (F.col("month") <= F.lit(end)))
    m = match_prices(s, actual.filter((F.col("month") >= F.lit(start)) & (F.col("month") <= F.lit(end))))
    g = m.groupBy("model", "area", "month").agg(F.avg(_p() - _a()).alias("mean_error"),
                                               F.count(F.lit(1)).alias("n"))
    return g.select("model", "area", "month", "mean_error", F.col("n").cast("bigint"))


def long_prices(matches: DataFrame) -> DataFrame:
    """Two rows per match: price_type 'actual' and 'predicted'."""
    pair = F.array(F.struct(F.lit("actual").alias("price_type"), _a().alias("price")),
                   F.struct(F.lit("predicted").alias("price_type"), _p().alias("price")))
    return matches.select("run_id", "area", "month", "model", F.inline(pair))


def volatility_ranking(actual: DataFrame) -> DataFrame:
    """Areas ranked by the coefficient of variation of their actual prices."""
    g = actual.groupBy("area").agg(F.count(F.lit(1)).alias("n_months"),
                                   F.avg(_a()).alias("mean_price"),
                                   F.stddev_pop(_a()).alias("_sd"))
    cv = F.try_divide(F.col("_sd"), F.col("mean_price")) * F.lit(100.0)
    g = g.withColumn("cv_pct", cv)
    rank = F.rank().over(Window.orderBy(F.col("cv_pct").desc_nulls_last()))
    return g.select("area", F.col("n_months").cast("bigint"), "mean_price", "cv_pct",
                    rank.cast("int").alias("volatility_rank"))


# ---------------------------------------------------------------- pivots and summaries

def quarterly_pivot(trend: DataFrame) -> DataFrame:
    """Quarter by model matrix of mean avg_llm over areas (rounded half to even),
    with the quarter's actual taken from the alphabetically first model's rows."""
    t = trend.filter(F.col("model").isNotNull())
    models = [r[0] for r in t.select("model").distinct().orderBy("model").collect()]
    wide = t.groupBy("yr", "qtr").pivot("model", models).agg(half_even(F.avg("avg_llm"), 0))
    first = t.groupBy("yr", "qtr").agg(F.min("model").alias("_first"))
    act = t.join(first, ["yr", "qtr"]).filter(F.col("model") == F.col("_first")) \
           .groupBy("yr", "qtr").agg(half_even(F.avg("avg_actual"), 0).alias("avg_actual"))
    return wide.join(act, ["yr", "qtr"], "left").orderBy("yr", "qtr")


def last_quarters(trend: DataFrame, n: int = 8) -> DataFrame:
    """The ``n`` latest quarters: mean generated price per model over areas and the
    actual of the alphabetically first model, oldest first."""
    t = trend.filter(F.col("model").isNotNull())
    quarters = t.select("yr", "qtr").distinct()
    latest = quarters.withColumn("_r", F.row_number().over(
        Window.orderBy(F.col("yr").desc(), F.col("qtr").desc()))).filter(F.col("_r") <= n).drop("_r")
    k = t.join(F.broadcast(latest), ["yr", "qtr"])
    llm = k.groupBy("yr", "qtr", "model").agg(half_even(F.avg("avg_llm"), 0).alias("avg_llm"))
    first = k.groupBy("yr", "qtr").agg(F.min("model").alias("_first"))
    act = k.join(first, ["yr", "qtr"]).filter(F.col("model") == F.col("_first")) \
           .groupBy("yr", "qtr").agg(half_even(F.avg("avg_actual"), 0).alias("avg_actual"))
    return llm.join(act, ["yr", "qtr"], "left") \
              .select("yr", F.col("qtr").cast("int"), "model", "avg_llm", "avg_actual") \
              .orderBy("yr", "qtr", "model")


def seasonal_pivot(seasonal: DataFrame) -> DataFrame:
    """Model by calendar-month matrix of mean bias over areas, months in calendar order."""
    s = seasonal.filter(F.col("model").isNotNull())
    present = sorted(r[0] for r in s.select("month_num").distinct().collect() if r[0] is not None)
    names = [MONTH_NAMES[m - 1] for m in present]
    return s.groupBy("model").pivot("month_name", names).agg(F.avg("avg_bias_dollars")).orderBy("model")


def block_bias(monthly: DataFrame, block_size: int = 20) -> DataFrame:
    """Mean rounded price_difference per block of ``block_size`` consecutive months
    of each (model, area), blocks numbered from 0."""
    m = monthly.filter(F.col("model").isNotNull())
    w = Window.partitionBy("model", "area").orderBy("month")
    m = m.withColumn("block", F.floor((F.row_number().over(w) - 1) / F.lit(block_size)).cast("bigint"))
    return m.groupBy("model", "area", "block").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.count(F.lit(1)).cast("bigint").alias("months"),
        F.avg("price_difference").alias("avg_price_difference"))


def gate_counts(quality: DataFrame) -> DataFrame:
    return quality.groupBy("quality_gate").agg(F.count(F.lit(1)).cast("bigint").alias("scorecards"))


def label_counts(suppression: DataFrame) -> DataFrame:
    return suppression.filter(F.col("model").isNotNull()).groupBy("smoothing_label") \
                      .agg(F.count(F.lit(1)).cast("bigint").alias("pairs"))


def model_scorecard(leaderboard: DataFrame, quality: DataFrame, suppression: DataFrame) -> DataFrame:
    """One row per model: leaderboard figures, gate counts and strongly smoothed areas."""
    q = quality.filter(F.col("model").isNotNull()).groupBy("model").agg(
        F.count(F.lit(1)).alias("scorecards"),
        F.count_if(F.col("quality_gate") == "PASS").alias("pass_scorecards"),
        F.count_if(F.col("quality_gate") == "FAIL").alias("fail_scorecards"))
    lb = leaderboard.filter(F.col("model").isNotNull()).select(
        "model", "overall_mape_pct", "avg_bias_dollars", "bias_direction", "accuracy_rank")
    hs = suppression.filter(F.col("model").isNotNull()).groupBy("model").agg(
        F.count_if(F.col("smoothing_label") == "HIGH_SMOOTHING").alias("high_smoothing_areas"))
    out = lb.join(q, "model", "full").join(hs, "model", "left")
    return out.select("model", "overall_mape_pct", "avg_bias_dollars", "bias_direction",
                      "accuracy_rank",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                        ("scorecards", "pass_scorecards", "fail_scorecards", "high_smoothing_areas")])


def run_scorecard(quality: DataFrame, accuracy: DataFrame) -> DataFrame:
    """Run quality rows extended with the run's accuracy against actual prices."""
    acc = accuracy.select("run_id", "mean_pct_error", "median_pct_error", "n_errors")
    out = quality.join(acc, "run_id", "left")
    return out.select("run_id", "model", "area", "total_records", "valid_records",
                      "validity_rate_pct", "quality_gate", "mean_pct_error", "median_pct_error",
                      F.coalesce("n_errors", F.lit(0)).cast("bigint").alias("n_errors"))


def error_percentiles(matches: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of row-level absolute percentage error per model."""
    e = matches.select("model", _ape().alias("_e")).filter(F.col("_e").isNotNull())
    g = e.groupBy("model").agg(F.count(F.lit(1)).alias("n"),
                               F.percentile_approx("_e", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return g.select("model", F.col("n").cast("bigint"), F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def distinct_runs(stored: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct runs per model (HyperLogLog++) and exact row counts."""
    g = stored.groupBy("model").agg(F.approx_count_distinct("run_id", rsd).alias("runs"),
                                    F.count(F.lit(1)).alias("rows"))
    return g.select("model", F.col("runs").cast("bigint"), F.col("rows").cast("bigint"))


def replay_churn(writes: DataFrame) -> DataFrame:
    """Per run: how much replayed writes changed the stored prices.

    writes: distinct write ids of the run; keys: distinct (area, month) keys;
    rewritten_keys: keys written more than once; changed_keys: keys whose first
    and latest writes carry different prices (NULL counts as a value);
    mean_abs_change: mean |latest - first| price over keys where both are non-NULL
    and differ. First and latest are by (inserted_at, write_id); each key is
    reduced map-side, so a run that rewrites a key millions of times is cheap.
    """
    w = writes.select("run_id", "area", "month", "write_id", "inserted_at", "price_usd")
    per_key = w.groupBy(*PRICE_KEY).agg(
        F.count_distinct("write_id").alias("_writes"),
        F.min(F.struct("inserted_at", "write_id", "price_usd")).alias("_first"),
        F.max(F.struct("inserted_at", "write_id", "price_usd")).alias("_last"))
    first, last = F.col("_first.price_usd"), F.col("_last.price_usd")
    changed = ~first.eqNullSafe(last)
    delta = F.when(changed & first.isNotNull() & last.isNotNull(), F.abs(last - first).cast("double"))
    g = per_key.groupBy("run_id").agg(
        F.sum("_writes").alias("writes"), F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("_writes") > 1).alias("rewritten_keys"),
        F.count_if(changed).alias("changed_keys"), F.avg(delta).alias("mean_abs_change"))
    return g.select("run_id", *[F.col(c).cast("bigint") for c in ("writes", "keys", "rewritten_keys",
                                                                  "changed_keys")], "mean_abs_change")

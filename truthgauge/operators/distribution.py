"""Distribution statistics per group: histograms, box statistics, moments,
kernel densities, normal Q-Q points, Shapiro-Wilk and Kolmogorov-Smirnov tests.

Each operator takes a frame, the value column and the group columns, and returns
one table for all groups at once. Group statistics (one row per group) are
joined back to the values; counts and sums use partial aggregation, so a group
holding a large share of the rows is still reduced map-side. The rank-based tests
number the values over range partitions, so a large group is spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.kolmogorov import ks_pvalue_udf
from ..functions.normal import norm_cdf, norm_pdf, norm_ppf, poly
from .keys import bounded, join_null_safe, materialize, small_side
from .ordering import group_position


def _values(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    return df.select(*by, F.col(value).cast("double").alias("_x")).filter(F.col("_x").isNotNull())


def _grouped(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str], list[str]]:
    """Group columns to work with: a constant one when there are none, so global
    statistics take the same (broadcast equi-join) path as grouped ones.
    Returns the frame, the working group columns and the columns to output."""
    by = list(by)
    if by:
        return df, by, by
    return df.withColumn("_all", F.lit(0)), ["_all"], []


def _reused_values(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """The non-NULL values, materialised because the operator reads them twice."""
    return materialize(_values(df, value, by))


def _counted_values(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """The distinct non-NULL values with their number of rows ``_c``, materialised
    because the operator reads them twice. Rows are counted before anything is written."""
    return materialize(_values(df, value, by).groupBy(*by, "_x").agg(F.count(F.lit(1)).alias("_c")))


def _edges(stats: DataFrame) -> DataFrame:
    lo = F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min"))
    hi = F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max"))
    return stats.withColumn("_lo", lo).withColumn("_hi", hi)


def _bin(bins: int):
    raw = F.floor((F.col("_x") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * F.lit(bins))
    return F.least(raw, F.lit(bins - 1)).cast("int")


def histogram(df: DataFrame, value: str, by: Sequence[str] = (), bins: int = 20) -> DataFrame:
    """Equal-width histogram per group over [min, max] (widened by 0.5 each way
    when constant); the maximum falls in the last bin. Empty bins are kept.

    Columns: by..., bin, lower, upper, count, density.
    """
    df, by, keep = _grouped(df, by)
    vals = _counted_values(df, value, by)
    stats = _edges(vals.groupBy(*by).agg(F.min("_x").alias("_min"), F.max("_x").alias("_max"),
                                         F.sum("_c").alias("_n")))
    stats = small_side(stats)
    binned = join_null_safe(vals, stats, by)
    counts = binned.groupBy(*by, _bin(bins).alias("bin")).agg(F.sum("_c").alias("count"))
    grid = stats.select(*by, "_lo", "_hi", "_n",
                        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = join_null_safe(grid, counts, by + ["bin"], "left")
    w = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    lower = F.col("_lo") + F.col("bin") * w
    return out.select(*keep, F.col("bin").cast("int").alias("bin"), lower.alias("lower"),
                      (lower + w).alias("upper"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                      (F.coalesce(F.col("count"), F.lit(0)) / (F.col("_n") * w)).alias("density"))


def histogram_by_type(df: DataFrame, value: str, by: Sequence[str], kind: str,
                      kinds: Sequence[str], bins: int = 20) -> DataFrame:
    """Histograms of each ``kind`` within a group on edges shared by all kinds.

    Density is NULL for a kind with no value in the group.
    Columns: by..., kind, bin, lower, upper, count, density.
    """
    by = list(by)
    vals = _counted_values(df, value, by + [kind])
    stats = small_side(_edges(vals.groupBy(*by).agg(F.min("_x").alias("_min"),
                                                     F.max("_x").alias("_max"))))
    binned = join_null_safe(vals, stats, by)
    counts = binned.groupBy(*by, kind, _bin(bins).alias("bin")).agg(F.sum("_c").alias("count"))
    per_kind = vals.groupBy(*by, kind).agg(F.sum("_c").alias("_nk"))
    grid = stats.select(*by, "_lo", "_hi",
                        F.explode(F.array(*[F.lit(k) for k in kinds])).alias(kind)) \
                .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    out = join_null_safe(join_null_safe(grid, counts, by + [kind, "bin"], "left"),
                         per_kind, by + [kind], "left")
    w = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    lower = F.col("_lo") + F.col("bin") * w
    cnt = F.coalesce(F.col("count"), F.lit(0))
    return out.select(*by, kind, F.col("bin").cast("int").alias("bin"), lower.alias("lower"),
                      (lower + w).alias("upper"), cnt.cast("bigint").alias("count"),
                      F.try_divide(cnt, F.col("_nk") * w).alias("density"))


def box_stats(df: DataFrame, value: str, by: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Quartiles (linear interpolation at (n - 1) p), whiskers at the most extreme
    values inside the k * IQR fences, and the count of values outside them.

    Columns: by..., n, q1, median, q3, whisker_low, whisker_high, outliers.
    """
    df, by, keep = _grouped(df, by)
    vals = _counted_values(df, value, by)
    q = vals.groupBy(*by).agg(F.sum("_c").alias("n"),
                              F.percentile("_x", [0.25, 0.5, 0.75], F.col("_c")).alias("_q"))
    q = q.select(*by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    q = q.withColumn("_lf", F.col("q1") - F.lit(k) * iqr).withColumn("_uf", F.col("q3") + F.lit(k) * iqr)
    q = materialize(q)
    joined = join_null_safe(vals, bounded(q.select(*by, "_lf", "_uf")), by)
    inside_lo = F.when(F.col("_x") >= F.col("_lf"), F.col("_x"))
    inside_hi = F.when(F.col("_x") <= F.col("_uf"), F.col("_x"))
    outside = (F.col("_x") < F.col("_lf")) | (F.col("_x") > F.col("_uf"))
    wh = joined.groupBy(*by).agg(F.min(inside_lo).alias("whisker_low"),
                                 F.max(inside_hi).alias("whisker_high"),
                                 F.sum(F.when(outside, F.col("_c")).otherwise(0)).alias("outliers"))
    out = join_null_safe(q, wh, by)
    return out.select(*keep, "n", "q1", "median", "q3", "whisker_low", "whisker_high",
                      F.col("outliers").cast("bigint").alias("outliers"))


def moments(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """n, mean, sample deviation, bias-corrected skewness (n >= 3) and excess
    kurtosis (n >= 4); both 0 for constant values.

    Columns: by..., n, mean, sd, skewness, kurtosis.
    """
    by = list(by)
    vals = _values(df, value, by)
    agg = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg("_x").alias("mean"),
                                F.stddev_samp("_x").alias("sd"), F.var_pop("_x").alias("_m2"),
                                F.skewness("_x").alias("_g1"), F.kurtosis("_x").alias("_g2"))
    n = F.col("n").cast("double")
    skew = (F.when(F.col("n") < 3, F.lit(None).cast("double"))
             .when(F.col("_m2") == 0, F.lit(0.0))
             .otherwise(F.try_divide(F.col("_g1") * F.sqrt(n * (n - 1)), n - 2)))
    kurt = (F.when(F.col("n") < 4, F.lit(None).cast("double"))
             .when(F.col("_m2") == 0, F.lit(0.0))
             .otherwise(F.try_divide(((n + 1) * F.col("_g2") + 6) * (n - 1), (n - 2) * (n - 3))))
    return agg.select(*by, "n", "mean", "sd", skew.alias("skewness"), kurt.alias("kurtosis"))


def kde(df: DataFrame, value: str, by: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth s * n^(-1/5) on ``points``
    evenly spaced points from the group minimum to its maximum.

    Each value is expanded to the grid in its own task and the contributions are
    summed with partial aggregation. Groups with n < 2 or zero deviation are left out.
    Columns: by..., point, x, density.
    """
    by = list(by)
    vals = _reused_values(df, value, by)
    stats = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("_x").alias("_s"),
                                  F.min("_x").alias("_min"), F.max("_x").alias("_max"))
    stats = stats.filter((F.col("_n") >= 2) & (F.col("_s") > 0)) \
                 .withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    stats = small_side(stats)
    grid_x = F.col("_min") + F.col("point") * (F.col("_max") - F.col("_min")) / F.lit(points - 1)
    expanded = (join_null_safe(vals, stats, by)
                .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
                .withColumn("_k", norm_pdf((grid_x - F.col("_x")) / F.col("_h"))))
    sums = expanded.groupBy(*by, "point").agg(F.sum("_k").alias("_sum"))
    out = join_null_safe(sums, stats, by)
    return out.select(*by, F.col("point").cast("int").alias("point"), grid_x.alias("x"),
                      (F.col("_sum") / (F.col("_n") * F.col("_h"))).alias("density"))


def _ranked(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Values with i (1-based rank in ascending order) and n per group."""
    return group_position(_values(df, value, by), by, ["_x"], "i", "n").withColumn("i", F.col("i") + 1)


def _with_group(rows: DataFrame, by: Sequence[str], **statistics: Column) -> DataFrame:
    """Add statistics of each group to its rows."""
    groups = rows.groupBy(*by).agg(*[c.alias(name) for name, c in statistics.items()])
    return join_null_safe(rows, small_side(groups), by)


def qq_points(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Sorted values against normal quantiles at Filliben's positions, with the
    least-squares line of value on quantile and its correlation.

    Columns: by..., i, theoretical, ordered, slope, intercept, r.
    """
    by = list(by)
    r = _ranked(df, value, by)
    n = F.col("n").cast("double")
    last = F.pow(F.lit(0.5), F.lit(1.0) / n)
    pos = (F.when(F.col("i") == F.col("n"), last)
            .when(F.col("i") == 1, F.lit(1.0) - last)
            .otherwise((F.col("i") - F.lit(0.3175)) / (n + F.lit(0.365))))
    pts = r.withColumn("theoretical", norm_ppf(pos)).withColumnRenamed("_x", "ordered")
    # Pearson's r written out: Spark's corr divides by zero for constant values.
    corr = F.try_divide(F.covar_pop("ordered", "theoretical"), F.sqrt(F.var_pop("ordered") * F.var_pop("theoretical")))
    # The line is undefined (NULL) for one value or constant values.
    defined = lambda c: F.when((F.count(F.lit(1)) > 1) & (F.min("ordered") < F.max("ordered")), c)
    pts = _with_group(pts, by, slope=defined(F.regr_slope("ordered", "theoretical")),
                      intercept=defined(F.regr_intercept("ordered", "theoretical")), r=defined(corr))
    return pts.select(*by, "i", "theoretical", "ordered", "slope", "intercept", "r")


# Royston (1995), AS R94: coefficients in ascending powers.
SW_C1 = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
SW_C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
SW_MU_SMALL = [0.5440, -0.39978, 0.025054, -0.0006714]
SW_SIGMA_SMALL = [1.3822, -0.77857, 0.062767, -0.0020322]
SW_MU_LARGE = [-1.5861, -0.31082, -0.083751, 0.0038915]
SW_SIGMA_LARGE = [-0.4803, -0.082676, 0.0030302]
SW_GAMMA = [-2.273, 0.459]


def shapiro_wilk(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Shapiro-Wilk W and p-value per group (Royston 1995, AS R94; exact p for
    n = 3). NULL for n < 3 or constant values.

    Columns: by..., n, w, p_value.
    """
    by = list(by)
    r = _ranked(df, value, by)
    n = F.col("n").cast("double")
    m = norm_ppf((F.col("i") - F.lit(0.375)) / (n + F.lit(0.25)))
    # The quantiles of the two largest values are those of their own rows.
    u = F.lit(1.0) / F.sqrt(n)
    r = _with_group(r.withColumn("_m", m), by, _S=F.sum(F.col("_m") * F.col("_m")), _mn=F.max("_m"),
                    _mn1=F.max(F.when(F.col("i") == F.col("n") - 1, F.col("_m")))).withColumn("_rs", F.sqrt(F.col("_S")))
    r = (r.withColumn("_an", F.try_divide(F.col("_mn"), F.col("_rs")) + poly(u, SW_C1))
          .withColumn("_an1", F.try_divide(F.col("_mn1"), F.col("_rs")) + poly(u, SW_C2)))
    m_n, m_n1, a_n, a_n1 = F.col("_mn"), F.col("_mn1"), F.col("_an"), F.col("_an1")
    phi = F.when(F.col("n") > 5,
                 F.try_divide(F.col("_S") - 2 * m_n * m_n - 2 * m_n1 * m_n1,
                              1 - 2 * a_n * a_n - 2 * a_n1 * a_n1)) \
           .otherwise(F.try_divide(F.col("_S") - 2 * m_n * m_n, 1 - 2 * a_n * a_n))
    r = r.withColumn("_phi", phi)
    i = F.col("i")
    big = F.col("n") > 5
    a = (F.when(F.col("n") == 3,
                F.when(i == 1, F.lit(-math.sqrt(0.5))).when(i == 3, F.lit(math.sqrt(0.5))).otherwise(F.lit(0.0)))
          .when(i == F.col("n"), a_n)
          .when(i == 1, -a_n)
          .when(big & (i == F.col("n") - 1), a_n1)
          .when(big & (i == 2), -a_n1)
          .otherwise(F.try_divide(F.col("_m"), F.sqrt(F.col("_phi")))))
    agg = r.withColumn("_a", a).groupBy(*by).agg(
        F.first("n").alias("n"), F.sum(F.col("_a") * F.col("_x")).alias("_ax"),
        F.var_pop("_x").alias("_vp"))
    nn = F.col("n").cast("double")
    ssx = F.col("_vp") * nn
    agg = agg.withColumn("_w", F.least(F.lit(1.0), F.try_divide(F.col("_ax") * F.col("_ax"), ssx)))
    w = F.col("_w")
    agg = agg.withColumn("_y", F.log(F.lit(1.0) - w)).withColumn("_gamma", poly(nn, SW_GAMMA))
    y, gamma = F.col("_y"), F.col("_gamma")
    small_z = F.try_divide(-F.log(gamma - y) - poly(nn, SW_MU_SMALL), F.exp(poly(nn, SW_SIGMA_SMALL)))
    large_z = F.try_divide(y - poly(F.log(nn), SW_MU_LARGE), F.exp(poly(F.log(nn), SW_SIGMA_LARGE)))
    agg = agg.withColumn("_z", F.when(F.col("n") <= 11, small_z).otherwise(large_z))
    p3 = F.greatest(F.lit(0.0), F.lit(6.0 / math.pi) * (F.asin(F.sqrt(w)) - F.lit(math.asin(math.sqrt(0.75)))))
    p = (F.when(F.col("n") == 3, p3)
          .when(w >= 1.0, F.lit(1.0))
          .when((F.col("n") <= 11) & (y >= gamma), F.lit(1e-99))
          .otherwise(norm_cdf(-F.col("_z"))))
    defined = (F.col("n") >= 3) & (F.col("_vp") > 0)
    return agg.select(*by, F.col("n").cast("bigint").alias("n"),
                      F.when(defined, w).alias("w"), F.when(defined, p).alias("p_value"))


def ks_normal(df: DataFrame, value: str, by: Sequence[str], standardize: bool = False) -> DataFrame:
    """Two-sided one-sample Kolmogorov-Smirnov test against N(0, 1).

    With ``standardize`` the values are first z-scored with the group mean and
    sample deviation (no Lilliefors correction); groups with n < 2 or zero
    deviation then get NULL d and p_value. Columns: by..., n, d, p_value.
    """
    by = list(by)
    ranked = _ranked(df, value, by)
    if standardize:  # which leaves the order as it is
        ranked = _with_group(ranked, by, _mean=F.avg("_x"), _sd=F.stddev_samp("_x"))
        ranked = ranked.withColumn("_x", F.when(F.col("_sd") > 0, F.try_divide(F.col("_x") - F.col("_mean"), F.col("_sd"))))
    n = F.col("n").cast("double")
    f = norm_cdf(F.col("_x"))
    gap = F.greatest(F.col("i") / n - f, f - (F.col("i") - 1) / n)
    agg = ranked.groupBy(*by).agg(F.first("n").alias("n"), F.max(gap).alias("_d"),
                                  F.count("_x").alias("_defined"))
    d = F.when(F.col("_defined") == F.col("n"), F.col("_d"))
    out = agg.select(*by, F.col("n").cast("bigint").alias("n"), d.alias("d"))
    return out.withColumn("p_value", F.when(F.col("d").isNotNull(), ks_pvalue_udf(F.col("n"), F.col("d"))))

"""Hand-worked and differential checks of the distribution operators."""

import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from truthgauge.functions.kolmogorov import kolmogorov_asymptotic_sf, ks_pvalue
from truthgauge.functions.normal import norm_cdf, norm_ppf
from truthgauge.operators import distribution as dist


def _frame(spark, values, group="g"):
    return spark.createDataFrame([(group, None if v is None else float(v)) for v in values], "g string, x double")


def test_normal_functions_match_python(spark):
    xs = [-38.0, -9.0, -7.5, -6.0, -3.2, -1.0, -0.3, 0.0, 0.25, 1.7, 4.0, 8.5]
    ps = [1e-12, 1e-6, 0.01, 0.02425, 0.2, 0.5, 0.74, 0.975, 0.999999]
    df = spark.createDataFrame([(x,) for x in xs], "x double").select("x", norm_cdf(F.col("x")).alias("c"))
    nd = statistics.NormalDist()
    for r in df.collect():
        assert r.c == pytest.approx(nd.cdf(r.x), rel=1e-12, abs=1e-15)
    dp = spark.createDataFrame([(p,) for p in ps], "p double").select("p", norm_ppf(F.col("p")).alias("q"))
    for r in dp.collect():
        assert r.q == pytest.approx(nd.inv_cdf(r.p), rel=1e-12)


def test_shapiro_wilk_published_example(spark):
    values = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    r = dist.shapiro_wilk(_frame(spark, values), "x", ["g"]).collect()[0]
    assert r.n == 11
    assert r.w == pytest.approx(0.788815, abs=1e-6)
    assert r.p_value == pytest.approx(0.006704, abs=1e-6)


def test_shapiro_wilk_small_and_constant_groups(spark):
    df = (_frame(spark, [1, 2, 4], "three").unionByName(_frame(spark, [5, 5, 5, 5], "const"))
          .unionByName(_frame(spark, [1, 2], "two")).unionByName(_frame(spark, [3, 1, 2, 8, 5], "five")))
    out = {r.g: r for r in dist.shapiro_wilk(df, "x", ["g"]).collect()}
    assert out["two"].w is None and out["const"].w is None
    # n = 3: exact p-value from W.
    w3 = out["three"].w
    assert w3 == pytest.approx(0.5 * (4 - 1) ** 2 / np.var([1, 2, 4]) / 3, rel=1e-9)
    assert out["three"].p_value == pytest.approx(
        6 / math.pi * (math.asin(math.sqrt(w3)) - math.asin(math.sqrt(0.75))), rel=1e-9)
    assert 0 < out["five"].w <= 1 and 0 < out["five"].p_value <= 1


def test_moments_example(spark):
    r = dist.moments(_frame(spark, [1, 2, 2, 3, 7, 11, None]), "x", ["g"]).collect()[0]
    assert r.n == 6
    assert r.sd == pytest.approx(3.881580, abs=1e-6)
    assert r.skewness == pytest.approx(1.284715, abs=1e-6)
    assert r.kurtosis == pytest.approx(0.570327, abs=1e-6)
    c = dist.moments(_frame(spark, [4, 4, 4, 4]), "x", ["g"]).collect()[0]
    assert c.skewness == 0 and c.kurtosis == 0
    s = dist.moments(_frame(spark, [4, 5]), "x", ["g"]).collect()[0]
    assert s.skewness is None and s.kurtosis is None


def test_box_stats_example(spark):
    r = dist.box_stats(_frame(spark, [1, 2, 2, 3, 7, 11]), "x", ["g"]).collect()[0]
    assert (r.q1, r.median, r.q3) == (2.0, 2.5, 6.0)
    assert (r.whisker_low, r.whisker_high, r.outliers) == (1.0, 11.0, 0)
    r = dist.box_stats(_frame(spark, [1, 2, 2, 3, 30]), "x", ["g"]).collect()[0]
    assert r.outliers == 1 and r.whisker_high == 3.0


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(7)
    values = rng.normal(10, 3, 500).round(3)
    out = dist.histogram(_frame(spark, values), "x", ["g"], bins=20).orderBy("bin").collect()
    counts, edges = np.histogram(values, bins=20)
    assert [r["count"] for r in out] == list(counts)
    assert [r.lower for r in out] == pytest.approx(list(edges[:-1]))
    width = edges[1] - edges[0]
    assert sum(r.density * width for r in out) == pytest.approx(1.0)


def test_histogram_constant_group(spark):
    out = dist.histogram(_frame(spark, [2, 2, 2]), "x", ["g"], bins=10).orderBy("bin").collect()
    assert len(out) == 10 and out[0].lower == 1.5 and out[-1].upper == pytest.approx(2.5)
    assert sum(r["count"] for r in out) == 3


def test_kde_matches_direct_sum(spark):
    values = [1.0, 2.0, 2.5, 4.0, 7.0]
    out = dist.kde(_frame(spark, values), "x", ["g"], points=200).orderBy("point").collect()
    s = np.std(values, ddof=1)
    h = s * len(values) ** -0.2
    grid = np.linspace(min(values), max(values), 200)
    expect = [np.exp(-((g - np.array(values)) / h) ** 2 / 2).sum() / (len(values) * h * math.sqrt(2 * math.pi))
              for g in grid]
    assert [r.density for r in out] == pytest.approx(expect, rel=1e-9)
    assert [r.x for r in out] == pytest.approx(list(grid))


def test_qq_points_line(spark):
    values = [3.0, 1.0, 2.0, 5.0, 4.0]
    out = dist.qq_points(_frame(spark, values), "x", ["g"]).orderBy("i").collect()
    n = 5
    last = 0.5 ** (1 / n)
    pos = [1 - last] + [(i - 0.3175) / (n + 0.365) for i in range(2, n)] + [last]
    nd = statistics.NormalDist()
    theo = [nd.inv_cdf(p) for p in pos]
    assert [r.theoretical for r in out] == pytest.approx(theo)
    assert [r.ordered for r in out] == [1.0, 2.0, 3.0, 4.0, 5.0]
    slope, intercept = np.polyfit(theo, [1, 2, 3, 4, 5], 1)
    assert out[0].slope == pytest.approx(slope) and out[0].intercept == pytest.approx(intercept)
    one = dist.qq_points(_frame(spark, [1.0]), "x", ["g"]).collect()[0]
    assert one.slope is None and one.r is None
    const = dist.qq_points(_frame(spark, [2.0, 2.0, 2.0]), "x", ["g"]).collect()
    assert all(r.slope is None and r.intercept is None and r.r is None for r in const)


def test_global_histogram_of_nothing(spark):
    empty = spark.createDataFrame([(None,)], "x double")
    assert dist.histogram(empty, "x", [], bins=10).count() == 0


def _ks_d(values):
    x = np.sort(values)
    n = len(x)
    nd = statistics.NormalDist()
    f = np.array([nd.cdf(v) for v in x])
    i = np.arange(1, n + 1)
    return max((i / n - f).max(), (f - (i - 1) / n).max())


def test_ks_statistic_and_pvalue(spark):
    values = [-1.2, -0.4, 0.1, 0.3, 0.8, 1.9, 2.4, -0.7]
    r = dist.ks_normal(_frame(spark, values), "x", ["g"]).collect()[0]
    assert r.d == pytest.approx(_ks_d(values))
    assert 0 < r.p_value < 1
    z = (np.array(values) - np.mean(values)) / np.std(values, ddof=1)
    rs = dist.ks_normal(_frame(spark, values), "x", ["g"], standardize=True).collect()[0]
    assert rs.d == pytest.approx(_ks_d(z))
    c = dist.ks_normal(_frame(spark, [3, 3, 3]), "x", ["g"], standardize=True).collect()[0]
    assert c.d is None and c.p_value is None


def test_ks_pvalue_known_values():
    # Closed forms at both ends of the exact distribution.
    n = 10
    assert ks_pvalue(n, 0.04) == 1.0
    assert ks_pvalue(n, 0.08) == pytest.approx(1 - math.factorial(n) * (2 * 0.08 - 1 / n) ** n)
    assert ks_pvalue(n, 0.95) == pytest.approx(2 * 0.05 ** n)
    # Exact values agree with the limit law for large n.
    assert ks_pvalue(5000, 0.02) == pytest.approx(kolmogorov_asymptotic_sf(math.sqrt(5000) * 0.02), abs=3e-3)
    # Monotone in d.
    ps = [ks_pvalue(30, d) for d in np.linspace(0.02, 0.9, 40)]
    assert all(a >= b - 1e-12 for a, b in zip(ps, ps[1:]))
    # Known value: n = 1 is uniform on [0.5, 1].
    assert ks_pvalue(1, 0.75) == pytest.approx(0.5)


def test_ks_pvalue_against_simulation():
    rng = np.random.default_rng(3)
    n = 12
    ds = []
    nd = statistics.NormalDist()
    for _ in range(4000):
        x = np.sort(rng.normal(size=n))
        f = np.array([nd.cdf(v) for v in x])
        i = np.arange(1, n + 1)
        ds.append(max((i / n - f).max(), (f - (i - 1) / n).max()))
    ds = np.array(ds)
    for d in (0.2, 0.3, 0.4):
        assert ks_pvalue(n, d) == pytest.approx((ds >= d).mean(), abs=0.025)


def _swilk_python(x):
    """Royston's AS R94 written out in plain Python, for comparison."""
    nd = statistics.NormalDist()
    x = sorted(x)
    n = len(x)
    if n == 3:
        a = [-math.sqrt(0.5), 0.0, math.sqrt(0.5)]
    else:
        m = [nd.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
        s = sum(v * v for v in m)
        u = 1 / math.sqrt(n)

        def poly(c, z):
            return sum(ci * z ** k for k, ci in enumerate(c))
        an = m[-1] / math.sqrt(s) + poly(dist.SW_C1, u)
        if n > 5:
            an1 = m[-2] / math.sqrt(s) + poly(dist.SW_C2, u)
            phi = (s - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an ** 2 - 2 * an1 ** 2)
            a = [-an, -an1] + [v / math.sqrt(phi) for v in m[2:-2]] + [an1, an]
        else:
            phi = (s - 2 * m[-1] ** 2) / (1 - 2 * an ** 2)
            a = [-an] + [v / math.sqrt(phi) for v in m[1:-1]] + [an]
    mean = sum(x) / n
    w = sum(ai * xi for ai, xi in zip(a, x)) ** 2 / sum((xi - mean) ** 2 for xi in x)
    w = min(w, 1.0)
    if n == 3:
        p = max(0.0, 6 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75))))
        return w, p
    y = math.log(1 - w)
    if n <= 11:
        gamma = -2.273 + 0.459 * n
        if y >= gamma:
            return w, 1e-99
        y = -math.log(gamma - y)
        mu = sum(c * n ** k for k, c in enumerate(dist.SW_MU_SMALL))
        sigma = math.exp(sum(c * n ** k for k, c in enumerate(dist.SW_SIGMA_SMALL)))
    else:
        ln = math.log(n)
        mu = sum(c * ln ** k for k, c in enumerate(dist.SW_MU_LARGE))
        sigma = math.exp(sum(c * ln ** k for k, c in enumerate(dist.SW_SIGMA_LARGE)))
    return w, 1 - nd.cdf((y - mu) / sigma)


def test_shapiro_wilk_matches_plain_python(spark):
    rng = np.random.default_rng(11)
    samples = {f"g{n}": list(rng.gamma(2.0, 3.0, n).round(4)) for n in
               [3, 4, 5, 6, 7, 11, 12, 20, 50, 200, 1000]}
    rows = [(g, float(v)) for g, vals in samples.items() for v in vals]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r for r in dist.shapiro_wilk(df, "x", ["g"]).collect()}
    for g, vals in samples.items():
        w, p = _swilk_python(vals)
        assert got[g].w == pytest.approx(w, rel=1e-9), g
        assert got[g].p_value == pytest.approx(p, rel=1e-6, abs=1e-12), g


def test_rank_tests_spread_a_large_group(spark):
    """One group of 20,000 made-up values beside a small one: no window holds a group, and the
    figures are those of the values alone."""
    rng = np.random.default_rng(3)
    values = np.round(rng.normal(size=20_000), 3)
    rows = [("large", float(v)) for v in values] + [(None, float(v)) for v in values[:50]]
    df = spark.createDataFrame(rows, "g string, x double").repartition(7)
    d = {r.g: r.d for r in dist.ks_normal(df, "x", ["g"]).collect()}
    assert d["large"] == pytest.approx(_ks_d(values.tolist())) and d[None] == pytest.approx(_ks_d(values[:50].tolist()))
    points = dist.qq_points(df, "x", ["g"])
    plan = points._jdf.queryExecution().executedPlan().toString()
    assert "Window [" not in plan.replace("Window [sum(_size", "")
    large = points.filter("g = 'large'").orderBy("i").collect()
    assert [r.ordered for r in large] == sorted(values.tolist()) and [r.i for r in large] == list(range(1, 20_001))
    w = {r.g: r.w for r in dist.shapiro_wilk(df, "x", ["g"]).collect()}
    assert w["large"] > 0.999 and w[None] > 0.9

"""Distribution and approximate reports over the real tables, against plain
Python/NumPy computed from the DuckDB error series."""

import math
import os
import statistics

import numpy as np
import pytest

from truthgauge.functions.kolmogorov import ks_pvalue
from truthgauge.plans import price_reports, price_sql, review_sql, reviews

from .reference import duck
from .test_statistics import _swilk_python

ND = statistics.NormalDist()


@pytest.fixture(scope="module")
def series(data_dir):
    base = os.path.join(data_dir, "sf0.01")
    con = duck(base)
    df = con.execute("WITH " + price_sql.ERRORS + " SELECT model, area, error FROM errs WHERE error IS NOT NULL").df()
    return base, {k: np.sort(g.error.to_numpy(dtype=float)) for k, g in df.groupby(["model", "area"])}


def _ks_d(x):
    n = len(x)
    f = np.array([ND.cdf(v) for v in x])
    i = np.arange(1, n + 1)
    return max((i / n - f).max(), (f - (i - 1) / n).max())


def test_shapiro_and_ks_queries(spark, series):
    base, groups = series
    sw = {(r.model, r.area): r for r in price_reports.shapiro_wilk(spark, base).collect()}
    raw = {(r.model, r.area): r for r in price_reports.ks_standard_normal(spark, base).collect()}
    std = {(r.model, r.area): r for r in price_reports.ks_standardized(spark, base).collect()}
    assert set(sw) == set(groups) == set(raw) == set(std)
    for k, x in groups.items():
        if len(x) >= 3 and x.max() > x.min():
            w, p = _swilk_python(list(x))
            assert sw[k].w == pytest.approx(w, rel=1e-9) and sw[k].p_value == pytest.approx(p, rel=1e-6, abs=1e-12)
        else:
            assert sw[k].w is None
        assert raw[k].n == len(x) and raw[k].d == pytest.approx(_ks_d(x), rel=1e-12)
        assert raw[k].p_value == pytest.approx(ks_pvalue(len(x), _ks_d(x)), abs=1e-12)
        if len(x) >= 2 and x.std(ddof=1) > 0:
            z = (x - x.mean()) / x.std(ddof=1)
            assert std[k].d == pytest.approx(_ks_d(np.sort(z)), rel=1e-9)
        else:
            assert std[k].d is None


def test_kde_and_qq_queries(spark, series):
    base, groups = series
    kde = {}
    for r in price_reports.error_kde(spark, base).collect():
        kde.setdefault((r.model, r.area), []).append(r)
    qq = {}
    for r in price_reports.qq_points(spark, base).collect():
        qq.setdefault((r.model, r.area), []).append(r)
    for k, x in groups.items():
        n = len(x)
        if n >= 2 and x.std(ddof=1) > 0:
            h = x.std(ddof=1) * n ** -0.2
            grid = np.linspace(x.min(), x.max(), 200)
            dens = np.exp(-((grid[:, None] - x[None, :]) / h) ** 2 / 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
            got = sorted(kde[k], key=lambda r: r.point)
            assert [r.density for r in got] == pytest.approx(list(dens), rel=1e-9)
        else:
            assert k not in kde
        pts = sorted(qq[k], key=lambda r: r.i)
        assert [r.ordered for r in pts] == pytest.approx(list(x))
        if n > 1 and x.max() > x.min():
            last = 0.5 ** (1 / n)
            pos = [1 - last] + [(i - 0.3175) / (n + 0.365) for i in range(2, n)] + [last]
            theo = np.array([ND.inv_cdf(p) for p in pos])
            slope, icpt = np.polyfit(theo, x, 1)
            assert pts[0].slope == pytest.approx(slope, rel=1e-8)
            assert pts[0].r == pytest.approx(np.corrcoef(theo, x)[0, 1], rel=1e-9)


def test_error_normality_report(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    con = duck(base)
    me = con.execute(price_sql.MEAN_ERRORS).df()
    got = {(r.model, r.area): r for r in price_reports.error_normality_report(spark, base).collect()}
    assert set(got) == set(map(tuple, me[["model", "area"]].drop_duplicates().itertuples(index=False)))
    for (m, a), g in me.groupby(["model", "area"]):
        x = np.sort(g.mean_error.to_numpy(dtype=float))
        r = got[(m, a)]
        assert r.n == len(x) and r.mean_error == pytest.approx(x.mean())
        if len(x) >= 3 and x.max() > x.min():
            assert r.sw_w == pytest.approx(_swilk_python(list(x))[0], rel=1e-9)
        if len(x) >= 2 and x.max() > x.min():
            z = np.sort((x - x.mean()) / x.std(ddof=1))
            assert r.ks_d == pytest.approx(_ks_d(z), rel=1e-9)
            assert r.ks_p == pytest.approx(ks_pvalue(len(x), _ks_d(z)), rel=1e-6)


def test_price_histogram_by_type(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    con = duck(base)
    long = con.execute(price_sql.PRICE_LONG).df()
    long = long[long.model.notna() & long.area.notna()]
    got = {}
    for r in price_reports.price_histogram_by_type(spark, base).collect():
        got[(r.model, r.area, r.price_type, r.bin)] = r
    for (m, a), g in long.groupby(["model", "area"]):
        vals = g.dropna(subset=["price"])
        lo, hi = vals.price.min(), vals.price.max()
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        for t in ("actual", "predicted"):
            x = vals[vals.price_type == t].price.to_numpy(dtype=float)
            counts, _ = np.histogram(x, bins=20, range=(lo, hi))
            assert [got[(m, a, t, b)]["count"] for b in range(20)] == list(counts)
            if len(x) == 0:
                assert all(got[(m, a, t, b)].density is None for b in range(20))


def _rank_ok(values, q, v, tol=0.01):
    values = np.asarray(values)
    return (values <= v).mean() >= q - tol and (values < v).mean() <= q + tol and v in values


def test_approximate_reports_within_bounds(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    con = duck(base)
    ape = con.execute("WITH " + price_sql.MATCHES + " SELECT model, " + price_sql.APE +
                      " AS e FROM matches WHERE price_usd IS NOT NULL").df().dropna(subset=["e"])
    for r in price_reports.approx_error_percentiles(spark, base).collect():
        vals = ape[ape.model.isna()].e if r.model is None else ape[ape.model == r.model].e
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, q, v)
    stored = con.execute("WITH " + price_sql.STORED + " SELECT model, run_id FROM stored").df()
    for r in price_reports.approx_distinct_runs(spark, base).collect():
        s = stored[stored.model.isna()] if r.model is None else stored[stored.model == r.model]
        exact = s.run_id.nunique()
        assert abs(r.runs - exact) <= 0.05 * exact and r.rows == len(s)
    rated = con.execute("WITH " + review_sql.RATED + " SELECT model, rating FROM rated WHERE rating IS NOT NULL").df()
    for r in reviews.approx_rating_quartiles(spark, base).collect():
        vals = rated[rated.model == r.model].rating
        assert r.n == len(vals)
        for q, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert _rank_ok(vals, q, v)

"""Reply ingestion, sheet loading and prompts against plain-Python versions."""

import json
import math
import os
import re
from decimal import Decimal

import pandas as pd
import pytest

from truthgauge.plans import actuals, generation, jobs

INTEGRAL = re.compile(r"\A([0-9]+)(\.0+)?\Z")
PLAIN = re.compile(r"\A[0-9]+(\.[0-9]+)?\Z")
WS = " \t\n\r\f\v"
YM = re.compile(r"\A[0-9]{4}-(0[1-9]|1[0-2])\Z")


def _strict(text):
    def reject(_):
        raise ValueError("non-finite number")
    try:
        return json.loads(text, parse_constant=reject)
    except (ValueError, TypeError):
        return None


def _array_of(body):
    if body is None:
        return None
    m = re.search(r"\[.*\]", body, re.S)
    if not m:
        return None
    v = _strict(m.group(0))
    if isinstance(v, str):
        return None
    return v if isinstance(v, list) else None


def _leaf(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def _price(v):
    t = _leaf(v)
    if t is None or not re.match(r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\Z", t.strip(WS)):
        return None
    value = Decimal(t.strip(WS))
    return int(value) if value == int(value) and abs(value) < 2 ** 63 else None


def _expected_price_rows(base):
    resp = pd.read_parquet(os.path.join(base, "price_responses.parquet"))
    req = pd.read_parquet(os.path.join(base, "price_requests.parquet")).set_index("request_id")
    rows = []
    for r in resp.itertuples():
        if r.request_id not in req.index:
            continue
        arr = _array_of(r.body)
        if arr is None:
            rows.append((r.response_id, None, "unparsed", None, None, None))
        elif len(arr) == 0:
            rows.append((r.response_id, None, "empty", None, None, None))
        else:
            for i, e in enumerate(arr):
                e = e if isinstance(e, dict) else {}
                area = _leaf(e.get("area"))
                rows.append((r.response_id, i, "ok", "" if area is None else area, _leaf(e.get("month")),
                             _price(e.get("median_price_usd"))))
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_replies_match_python_parser(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    got = jobs.ingest_price_responses(spark, base)
    assert got.columns == ["response_id", "position", "request_id", "run_id", "model", "area", "month",
                           "price_usd", "source_used", "inserted_at", "status"]
    mine = sorted(((r.response_id, r.position, r.status, r.area, r.month, r.price_usd) for r in got.collect()),
                  key=lambda t: (t[0], -1 if t[1] is None else t[1]))
    expect = sorted(_expected_price_rows(base), key=lambda t: (t[0], -1 if t[1] is None else t[1]))
    assert mine == expect


def test_price_rows_are_stamped(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    rows = jobs.ingest_price_responses(spark, base).collect()
    req = pd.read_parquet(os.path.join(base, "price_requests.parquet")).set_index("request_id")
    for r in rows[:200]:
        q = req.loc[r.request_id]
        assert r.run_id == pd.Timestamp(q.requested_at).strftime("%Y%m%d%H%M%S")
        assert r.model == q.model


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_categories(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    cats = generation.classify_prices(spark, base).toPandas()
    ok = jobs.ingest_price_responses(spark, base).filter("status = 'ok'").count()
    assert len(cats) == ok
    assert set(cats.category) <= {"missing_field", "non_numeric", "malformed_month", "outside_request",
                                  "out_of_range", "valid"}
    prompts = generation.price_prompts(spark, base).toPandas().set_index("request_id")
    for r in cats.itertuples():
        if r.category == "valid":
            p = prompts.loc[r.request_id]
            assert YM.match(r.month) and p.first_month <= r.month <= p.last_month
            assert 100_000 <= r.price_usd <= 5_000_000
        if r.category == "malformed_month":
            assert r.price_usd is not None and not (isinstance(r.price_usd, float) and math.isnan(r.price_usd))
            assert r.month is None or not YM.match(r.month)


def test_price_prompts_month_range(spark):
    import datetime as dt
    # Made-up requests for the test.
    req = spark.createDataFrame([
        (1, "m", "CA", 2020, dt.datetime(2026, 7, 3)), (2, "m", "Los Angeles", 2026, dt.datetime(2026, 7, 3)),
        (3, "m", "CA", 2027, dt.datetime(2026, 7, 3))],
        "request_id bigint, model string, area string, year bigint, requested_at timestamp")
    out = {r.request_id: r for r in generation.price_prompt_rows(req).collect()}
    assert (out[1].first_month, out[1].last_month) == ("2020-01", "2020-12")
    assert (out[2].first_month, out[2].last_month) == ("2026-01", "2026-07")
    assert out[3].first_month is None and out[3].prompt is None
    assert "Los Angeles" in out[2].prompt and "2026-01" in out[2].prompt and "2026-07" in out[2].prompt


def test_review_prompts(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    out = generation.review_prompts(spark, base).toPandas()
    titles = pd.read_parquet(os.path.join(base, "movies.parquet")).movie_title.unique()
    assert len(out) == len(titles) * 6 * 10
    assert out.seed.between(1, 999_999).all()
    assert not out.duplicated(["movie_title", "model", "position"]).any()
    assert all(t in p and str(s) in p for t, s, p in zip(out.movie_title, out.seed, out.prompt))


def _object_of(body):
    if body is None:
        return None
    m = re.search(r"\{.*\}", body, re.S)
    if not m:
        return None
    v = _strict(m.group(0))
    return v if isinstance(v, dict) else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_review_replies_match_python_parser(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    got = jobs.ingest_review_responses(spark, base).toPandas()
    resp = pd.read_parquet(os.path.join(base, "review_responses.parquet"))
    top = pd.read_parquet(os.path.join(base, "generated_reviews.parquet")).review_id.max()
    resp = resp.sort_values(["received_at", "response_id"])
    expect = []
    n = 0
    for r in resp.itertuples():
        o = _object_of(r.body)
        if o is None:
            continue
        n += 1
        movie = _leaf(o.get("movie"))
        expect.append((int(top) + n, r.run_id, r.model[:64], None if movie is None else movie[:256],
                       _leaf(o.get("ratings")), _leaf(o.get("review"))))
    mine = [(r.review_id, r.run_id, r.model, r.movie_title, r.ratings, r.review_text)
            for r in got.sort_values("review_id").itertuples()]
    mine = [tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in t) for t in mine]
    assert len(mine) == len(expect)
    # Numbers are compared by value: JSON text of a number may be normalised.
    for a, b in zip(mine, expect):
        assert a[:4] == b[:4] and a[5] == b[5]
        if a[4] != b[4]:
            assert float(a[4]) == float(b[4])


def _month_py(date_ym, mon_yr):
    names = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
    if date_ym is not None and YM.match(date_ym.strip(WS)):
        return date_ym.strip(WS)
    if mon_yr is None:
        return None
    t = mon_yr.strip(WS)
    for pat, yi, mi in ((r"\A([A-Za-z]{3})-([0-9]{4})\Z", 2, 1), (r"\A([A-Za-z]{3})-([0-9]{2})\Z", 2, 1),
                        (r"\A([0-9]{1,2})-([A-Za-z]{3})\Z", 1, 2)):
        m = re.match(pat, t)
        if m:
            y = m.group(yi)
            year = int(y) if len(y) == 4 else (1900 + int(y) if int(y) >= 70 else 2000 + int(y))
            name = m.group(mi).lower()
            if name not in names:
                return None
            return f"{year:04d}-{names.index(name) + 1:02d}"
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_actuals_matches_python(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    wide = pd.read_parquet(os.path.join(base, "actuals_wide.parquet"))
    best = {}
    for r in wide.itertuples():
        month = _month_py(r.date_ym, r.mon_yr)
        for col, area in actuals.AREA_COLUMNS.items():
            raw = getattr(r, col)
            if month is None or raw is None:
                continue
            t = raw.strip(WS)
            if not PLAIN.match(t):
                continue
            v = float(t)
            if 100_000 <= v <= 5_000_000:
                best[(month, area)] = max(v, best.get((month, area), v))
    got = {(r.month, r.area): float(r.actual_price_usd) for r in jobs.load_actuals(spark, base).collect()}
    assert got == pytest.approx(best)


def test_profile_actuals_matches_pandas(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    wide = pd.read_parquet(os.path.join(base, "actuals_wide.parquet"))
    got = {r.region: r for r in actuals.profile_actuals(spark, base).collect()}
    regions = [c for c in wide.columns if c not in ("mon_yr", "date_ym")]
    assert set(got) == set(regions)
    for c in regions:
        s = wide[c]
        readable = s.dropna().map(lambda t: float(t.strip(WS)) if PLAIN.match(t.strip(WS)) else None).dropna()
        g = got[c]
        assert g.months == len(s) and g.null_values == s.isna().sum()
        assert g.unreadable == s.notna().sum() - len(readable)
        assert g.min_price == (readable.min() if len(readable) else None)
        assert g.out_of_range == ((readable < 100_000) | (readable > 5_000_000)).sum()


def test_prompt_templates(spark):
    import datetime as dt
    # Made-up request and title for the test.
    req = spark.createDataFrame([(1, "m", "CA", 2020, dt.datetime(2026, 7, 3))],
                                "request_id bigint, model string, area string, year bigint, requested_at timestamp")
    p = generation.price_prompt_rows(req, "100% sure: {area} {first}..{last}").collect()[0].prompt
    assert p == "100% sure: CA 2020-01..2020-12"
    movies = spark.createDataFrame([("Glass Orchard",)], "movie_title string")
    r = generation.review_prompt_rows(movies, ["m"], 2, "Review {title} (seed {seed})").collect()
    assert all(x.prompt == f"Review Glass Orchard (seed {x.seed})" for x in r) and len(r) == 2


def test_sheet_csv_to_validated_actuals(spark, tmp_path):
    # Made-up sheet rows for the test: mixed month labels, a comma price, #N/A and a lost digit.
    path = tmp_path / "sheet.csv"
    path.write_text("Mon-Yr,Date,CA,Los Angeles,S.F. Bay Area,San Diego\n"
                    "Jan-1990,1990-01,193770.0,212800.0,302200.0,183810.0\n"
                    "9-Sep,,\"835,000\",#N/A,900000,31939.0\n"
                    "Feb-90,1990-02,194000,,301000,184000.5\n")
    wide = actuals.read_actuals_csv(spark, str(path))
    assert wide.columns == ["mon_yr", "date_ym", "ca", "los_angeles", "sf_bay_area", "san_diego"]
    got = {(r.month, r.area): float(r.actual_price_usd) for r in actuals.validated_actuals(wide).collect()}
    assert got == {("1990-01", "CA"): 193770.0, ("1990-01", "Los Angeles"): 212800.0,
                   ("1990-01", "San Diego"): 183810.0, ("1990-02", "CA"): 194000.0,
                   ("1990-02", "San Diego"): 184000.5}
    profile = {r.region: r for r in actuals.profile(wide).collect()}
    assert profile["ca"].unreadable == 1 and profile["los_angeles"].null_values == 1
    assert profile["san_diego"].out_of_range == 1


def test_price_values_are_read_as_written(spark):
    import datetime as dt
    # Made-up replies for the test: number forms, text that looks like an object, and other elements.
    price = lambda v: '[{"area": "CA", "month": "2024-01", "median_price_usd": %s}]' % v
    cases = {price("12345678.0"): 12345678, price("7.65e5"): 765000, price("765000.00000000000001"): None,
             price('" 765000.0 "'): 765000, price('"$765,000"'): None, price("null"): None, price("true"): None,
             '["{\\"median_price_usd\\": 765000}"]': None, "[5]": None, 'Sure: ' + price("765000") + ".": 765000}
    t = dt.datetime(2026, 7, 1)
    responses = spark.createDataFrame([(i, 1, "primary", body, t) for i, body in enumerate(cases)],
                                      "response_id bigint, request_id bigint, endpoint string, body string, received_at timestamp")
    requests = spark.createDataFrame([(1, "m", "CA", 2024, t)],
                                     "request_id bigint, model string, area string, year bigint, requested_at timestamp")
    rows = generation.price_reply_rows(responses, requests).orderBy("response_id").collect()
    assert [r.price_usd for r in rows] == list(cases.values()) and {r.status for r in rows} == {"ok"}

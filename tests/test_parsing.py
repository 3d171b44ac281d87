"""Hand-worked cases for the text parsers (ratings, critic scores, months,
prices and JSON replies)."""

from pyspark.sql import functions as F

from truthgauge.functions.jsontext import parse_as_written, strict_array, strict_object_text
from truthgauge.functions.ratings import clean_rating, critic_score_float, critic_score_text, scale_mismatch
from truthgauge.functions.rounding import half_even, half_up
from truthgauge.functions.text import integral_price, plain_decimal
from truthgauge.schemas import REVIEW_OBJECT


def _eval(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


RATING_CASES = [
    ("4", 4.0), ("4.8", 4.8), ("3.5/5", 3.5), ("8/10", 8.0), ("Rating: 4.5 out of 10", 4.5),
    ("5-Mar", 5.0), ("-3", 3.0), (".5", 5.0), ("<integer>/5", 5.0), (" 4 \n", 4.0), ("4 stars", 4.0),
    ("great movie", None), ("B+", None), ("", None), (None, None), ("４/５", None),
]


def test_clean_rating(spark):
    got = _eval(spark, [c[0] for c in RATING_CASES], clean_rating)
    assert got == [c[1] for c in RATING_CASES]


def test_critic_score_text(spark):
    cases = [("3.5/5", "3.5/5"), ("4", "4/5"), ("8/10", "8/5"), ("3/4", "3/5"), ("4-Mar", "4/5"),
             ("72/100", "72/5"), (" 4/5 ", "4/5"), ("B+", None), (None, None), ("3.4", "3.4/5")]
    assert _eval(spark, [c[0] for c in cases], critic_score_text) == [c[1] for c in cases]


def test_critic_score_float(spark):
    cases = [("3.5/5", 3.5), ("4", 4.0), (" 4/5 ", 4.0), ("3.4", 3.4), ("8/10", None), ("4-Mar", None),
             ("B+", None), ("72/100", None), (None, None), ("4/5\n", 4.0), ("4/5 x", None)]
    assert _eval(spark, [c[0] for c in cases], critic_score_float) == [c[1] for c in cases]


def test_scale_mismatch(spark):
    cases = [("8/10", True), ("Rating: 4 out of 10", True), ("4/5", False), ("Rating: 4 out of 5", False),
             ("4", False), (None, False), ("7/10 stars", True), ("4.5 / 5.0", False), ("great", False)]
    assert _eval(spark, [c[0] for c in cases], scale_mismatch) == [c[1] for c in cases]


def test_plain_and_integral_numbers(spark):
    plain = [("835000.0", 835000.0), (" 835000 ", 835000.0), ("835,000", None), ("#N/A", None), ("", None),
             ("-5", None), ("1e5", None), ("NaN", None), (None, None)]
    assert _eval(spark, [c[0] for c in plain], plain_decimal) == [c[1] for c in plain]
    integral = [("765000", 765000), ("765000.0", 765000), ("765000.5", None), ("$765,000", None),
                ("unknown", None), (None, None), (" 765000 ", 765000), ("99999999999999999999", None)]
    assert _eval(spark, [c[0] for c in integral], integral_price) == [c[1] for c in integral]


def test_rounding(spark):
    assert _eval(spark, [1.005, 2.675, -1.005, 0.125, None], lambda c: half_up(c, 2), "double") == \
        [1.01, 2.68, -1.01, 0.13, None]
    assert _eval(spark, [0.125, 0.135, 2.5, 3.5], lambda c: half_even(c, 2), "double") == [0.12, 0.14, 2.5, 3.5]


def test_strict_json_extraction(spark):
    # Made-up replies for the test: prose wrappers, fences, cut-off and malformed JSON.
    arrays = [
        ('[{"a": 1}]', '[{"a":1}]'),
        ('Sure! Here you go:\n```json\n[{"a": "x"}]\n```', '[{"a":"x"}]'),
        ("[{'a': 1}]", None),
        ('[{"a": 1}, {"a": 2', None),
        ('[1] and also [2]', None),
        ("I'm sorry, I can't help with that.", None),
        ('', None), (None, None), ('[]', '[]'), ('[NaN]', None),
        ('[{"a": 1}], {"note": 1}]', None), ('[{"a": 1}],0]', None), ('[{"a": 1}], "x"]', None),
    ]
    assert _eval(spark, [c[0] for c in arrays], lambda c: F.to_json(strict_array(c))) == [c[1] for c in arrays]
    objects = [
        ('{"movie": "M", "ratings": 4}', '{"movie": "M", "ratings": 4}'),
        ('Here: {"movie": "M"} hope it helps', '{"movie": "M"}'),
        ("{'movie': 'M'}", None), ('{"movie": "M"', None), ('[{"movie": "M"}]', '{"movie": "M"}'),
        ('{"movie":"A"},{"x":1}] }', None), ('{"movie":"A"},{"x":1}', None),
    ]
    assert _eval(spark, [c[0] for c in objects], strict_object_text) == [c[1] for c in objects]



def test_numbers_in_replies_keep_their_digits(spark):
    # Made-up reply objects for the test; the expected value is that of ratings.
    cases = [
        ('{"ratings": 4.50}', "4.50"), ('{"ratings":1e1}', "1e1"), ('{"ratings": -0.0 }', "-0.0"),
        ('{"ratings":12345678901234567890.5}', "12345678901234567890.5"), ('{"ratings":"4.50"}', "4.50"),
        ('{"review": "Score: 4.50, \\"good: 3\\" \\\\", "ratings": 3.0}', "3.0"), ('{"ratings": true}', "true"),
        ('{"ratings": null}', None), ('{"movie": "4"}', None), ('{"ratings": {"a": [1, "2"]}}', '{"a":[1,"2"]}'),
        ('{"ratings": "[1.50] of 2"}', "[1.50] of 2"), ("no JSON", None),
    ]
    texts = [c[0] for c in cases]
    read = lambda field: _eval(spark, texts, lambda c: parse_as_written(strict_object_text(c), REVIEW_OBJECT)[field])
    assert read("ratings") == [c[1] for c in cases]
    assert read("review")[5] == 'Score: 4.50, "good: 3" \\'


def test_utc_fields_ignore_session_time_zone(spark):
    import datetime as dt
    from truthgauge.functions.times import utc_date, utc_format
    df = spark.createDataFrame([(dt.datetime(2026, 7, 1, 23, 51, 40, tzinfo=dt.timezone.utc),)], "ts timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            r = df.select(utc_format(F.col("ts"), "yyyyMMddHHmmss").alias("run"),
                          utc_date(F.col("ts")).alias("day")).collect()[0]
            assert (r.run, r.day) == ("20260701235140", dt.date(2026, 7, 1)), tz
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

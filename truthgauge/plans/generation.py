"""Prompt building, batch generation and ingestion of raw model replies.

Price replies are meant to be a JSON array of {"area", "month",
"median_price_usd"}; review replies one JSON object {"movie", "model",
"ratings", "review"}. Both may be wrapped in prose, cut short or refused, so
every reply is kept with a status instead of failing the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.jsontext import parse_as_written, strict_array, strict_object_text, variant_text
from ..functions.months import is_year_month
from ..functions.text import clip, integral_number, integral_price
from ..functions.times import utc_format, utc_wall_clock
from ..operators.ordering import global_position
from ..schemas import PRICE_ELEMENT, REVIEW_OBJECT
from ..sources.tables import read_table
from .prices import HIGH_PRICE, LOW_PRICE

# Prompt templates of this package; any wording works as long as the fields appear verbatim.
PRICE_PROMPT = ("Give the median house price in USD for {area} for every month from {first} to "
                "{last}. Answer only with a JSON array of objects with the keys area, month "
                "(YYYY-MM) and median_price_usd.")
REVIEW_PROMPT = ("Write a short review (50 to 100 words) of the movie {title} and rate it from 1 to 5. "
                 "Answer only with a JSON object with the keys movie, model, ratings and review. "
                 "Seed: {seed}.")

DEFAULT_REVIEW_MODELS = ["lynx-7b", "heron-13b", "otter-2", "marten-3b", "coder-lynx-7b", "otter-2-mini"]
REVIEWS_PER_TITLE = 10
MAX_SEED = 999_999


def run_id_of(ts) -> F.Column:
    """A run id: the run's timestamp as 14 digits yyyyMMddHHmmss (UTC)."""
    return utc_format(ts, "yyyyMMddHHmmss")


def stamp_run(df: DataFrame, run_ts, model: str | None = None, source_used: bool | None = None) -> DataFrame:
    """Add the run id (``run_ts`` as yyyyMMddHHmmss), and when given the model and
    the endpoint flag (true for the primary endpoint)."""
    ts = run_ts if isinstance(run_ts, F.Column) else F.lit(run_ts).cast("timestamp")
    out = df.withColumn("run_id", run_id_of(ts))
    if model is not None:
        out = out.withColumn("model", F.lit(model))
    if source_used is not None:
        out = out.withColumn("source_used", F.lit(source_used))
    return out


def normalize_price_batch(df: DataFrame) -> DataFrame:
    """Typed price rows from text fields: price to a nullable integer (junk, fractions
    and symbols to NULL), month kept as text, missing area or source to '', source
    cut to 64 characters."""
    out = df.withColumn("price_usd", integral_price(F.col("price_usd").cast("string"))) \
            .withColumn("area", F.coalesce(F.col("area"), F.lit("")))
    source = F.col("source") if "source" in df.columns else F.lit(None).cast("string")
    return out.withColumn("source", clip(F.coalesce(source, F.lit("")), 64))


# ---------------------------------------------------------------- prompts

def price_prompt_rows(requests: DataFrame, template: str = PRICE_PROMPT) -> DataFrame:
    """One prompt per request covering January of the requested year up to December,
    or up to the request's month in the request's own year; none for later years.
    ``template`` names the fields {area}, {first} and {last}."""
    y = F.col("year")
    req_year = F.year(utc_wall_clock(F.col("requested_at")))
    first = F.when(y <= req_year, F.format_string("%04d-01", y))
    last = (F.when(y < req_year, F.format_string("%04d-12", y))
             .when(y == req_year, F.format_string("%04d-%02d", y, F.month(utc_wall_clock(F.col("requested_at"))))))
    prompt = F.when(first.isNotNull(), F.format_string(
        template.replace("%", "%%").replace("{area}", "%1$s").replace("{first}", "%2$s").replace("{last}", "%3$s"),
        F.col("area"), first, last))
    return requests.select("request_id", "model", "area", first.alias("first_month"),
                           last.alias("last_month"), prompt.alias("prompt"))


def review_prompt_rows(movies: DataFrame, models: Sequence[str] = DEFAULT_REVIEW_MODELS,
                       n: int = REVIEWS_PER_TITLE, template: str = REVIEW_PROMPT) -> DataFrame:
    """``n`` prompts per distinct catalogue title and model, each with a seed in
    1..999999 drawn from a hash of (title, model, position), so reruns repeat it."""
    titles = movies.select("movie_title").distinct()
    expanded = titles.select("movie_title",
                             F.explode(F.array(*[F.lit(m) for m in models])).alias("model")) \
                     .withColumn("position", F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(n).cast("bigint"))))
    seed = (F.pmod(F.xxhash64("movie_title", "model", "position"), F.lit(MAX_SEED)) + 1).cast("bigint")
    prompt = F.format_string(template.replace("%", "%%").replace("{title}", "%1$s").replace("{seed}", "%2$d"),
                             F.col("movie_title"), F.col("seed"))
    return expanded.withColumn("seed", seed).withColumn("prompt", prompt)


# ---------------------------------------------------------------- generation

GENERATED = T.StructType([
    T.StructField("prompt_id", T.LongType(), False),
    T.StructField("endpoint", T.StringType(), False),
    T.StructField("body", T.StringType(), True),
    T.StructField("received_at", T.TimestampType(), False),
])


def batch_generate(prompts: DataFrame, id_col: str, primary: Callable[[dict], str],
                   fallback: Callable[[dict], str] | None = None,
                   columns: Sequence[str] = ("model", "prompt")) -> DataFrame:
    """Send each prompt row to ``primary(row)``, ``row`` being a dict of ``columns``;
    on ``ConnectionError`` use ``fallback(row)``. Returns prompt_id, endpoint
    ('primary' | 'fallback'), body and received_at.

    Model calls do not repeat when Spark retries a task, so callers write this
    output once (keyed by prompt_id) and read every later step from that table.
    """
    names = [id_col] + [c for c in columns if c != id_col]

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            ids, endpoints, bodies, times = [], [], [], []
            for rec in pdf.to_dict("records"):
                endpoint = "primary"
                try:
                    body = primary(rec)
                except ConnectionError:
                    if fallback is None:
                        raise
                    endpoint = "fallback"
                    body = fallback(rec)
                ids.append(int(rec[id_col]))
                endpoints.append(endpoint)
                bodies.append(body)
                times.append(pd.Timestamp.now(tz="UTC"))
            yield pd.DataFrame({"prompt_id": pd.Series(ids, dtype="int64"), "endpoint": endpoints,
                                "body": pd.Series(bodies, dtype="object"),
                                "received_at": pd.Series(times, dtype="datetime64[us, UTC]")})

    return prompts.filter(F.col("prompt").isNotNull()).select(*names).mapInPandas(call, GENERATED)


# ---------------------------------------------------------------- ingestion of price replies

def parse_price_replies(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per array element of each parseable reply (status 'ok'), one row with
    status 'empty' for an empty array and 'unparsed' for anything else.

    Besides the output columns the frame keeps ``_missing`` (a field is absent) for
    validation.
    """
    # Requests are narrow (id, model, time): the planner broadcasts them while their
    # size is under the broadcast threshold, so the reply bodies are not shuffled.
    req = requests.select("request_id", "model", "requested_at")
    joined = responses.join(req, "request_id", "inner")
    parsed = joined.withColumn("_arr", strict_array(F.col("body")))
    exploded = parsed.select("*", F.posexplode_outer("_arr").alias("_pos", "_elem"))
    elem = F.col("_elem")
    is_obj = F.schema_of_variant(elem).startswith("OBJECT")
    field = lambda name: F.when(is_obj, variant_text(elem, "$." + name))
    missing = [~is_obj | F.try_variant_get(elem, "$." + f.name, "variant").isNull() for f in PRICE_ELEMENT]
    status = (F.when(F.col("_arr").isNull(), F.lit("unparsed"))
               .when(F.size("_arr") == 0, F.lit("empty")).otherwise(F.lit("ok")))
    ok = status == "ok"
    return exploded.select(
        "response_id",
        F.col("_pos").cast("bigint").alias("position"),
        "request_id",
        run_id_of(F.col("requested_at")).alias("run_id"),
        "model",
        F.when(ok, F.coalesce(field("area"), F.lit(""))).alias("area"),
        F.when(ok, field("month")).alias("month"),
        F.when(ok, integral_number(field("median_price_usd"))).alias("price_usd"),
        (F.col("endpoint") == "primary").alias("source_used"),
        F.col("received_at").alias("inserted_at"),
        status.alias("status"),
        F.coalesce(missing[0] | missing[1] | missing[2], F.lit(True)).alias("_missing"),
        F.col("body").alias("_body"))


def price_reply_rows(responses: DataFrame, requests: DataFrame) -> DataFrame:
    cols = ["response_id", "position", "request_id", "run_id", "model", "area", "month",
            "price_usd", "source_used", "inserted_at", "status"]
    return parse_price_replies(responses, requests).select(*cols)


def to_price_writes(rows: DataFrame, next_write_id: int | F.Column) -> DataFrame:
    """Status 'ok' rows as price write log rows with write ids continuing after
    ``next_write_id - 1`` in (response_id, position) order."""
    ok = rows.filter(F.col("status") == "ok")
    pos = global_position(ok.select("response_id", "position", "run_id", "month", "area", "model",
                                    "price_usd", "source_used", "inserted_at"),
                          ["response_id", "position"], "_p")
    start = next_write_id if isinstance(next_write_id, F.Column) else F.lit(next_write_id)
    return pos.select((F.col("_p") + start).cast("bigint").alias("write_id"), "run_id", "month", "area",
                      "model", "price_usd", F.lit("").alias("source"), "source_used", "inserted_at",
                      "response_id", "position")


def classified_elements(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Every parsed element with its area and its first validation failure, or 'valid'."""
    rows = parse_price_replies(responses, requests).filter(F.col("status") == "ok")
    window = price_prompt_rows(requests).select("request_id", "first_month", "last_month")
    j = rows.join(window, "request_id", "left")
    inside = F.coalesce((F.col("month") >= F.col("first_month")) & (F.col("month") <= F.col("last_month")),
                        F.lit(False))
    p = F.col("price_usd")
    category = (F.when(F.col("_missing"), F.lit("missing_field"))
                 .when(p.isNull(), F.lit("non_numeric"))
                 .when(~is_year_month(F.col("month")), F.lit("malformed_month"))
                 .when(~inside, F.lit("outside_request"))
                 .when((p < LOW_PRICE) | (p > HIGH_PRICE), F.lit("out_of_range"))
                 .otherwise(F.lit("valid")))
    return j.select("response_id", "position", "request_id", "area", "month", "price_usd",
                    category.alias("category"))


def price_categories(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Every parsed element classified by its first validation failure, or 'valid'."""
    return classified_elements(responses, requests).drop("area")


def missing_months(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request the months that still lack a usable price, to be requested again.

    A month is delivered when a reply holds a valid price for it and for the request's
    area. Requests for years to come ask for no month and are left out. ``status`` is
    'complete', 'unanswered' (no reply), 'failed' (replies without a usable month) or
    'partial'.
    """
    months = F.transform(F.sequence(F.lit(1), F.substring("last_month", 6, 2).cast("int")),
                         lambda m: F.concat(F.substring("first_month", 1, 5), F.lpad(m.cast("string"), 2, "0")))
    asked = price_prompt_rows(requests).filter("first_month IS NOT NULL").select("request_id", months.alias("_asked"))
    asked = asked.join(requests.select("request_id", "model", "area", "year"), "request_id")
    # At most twelve different months are kept per request, before anything is shuffled.
    delivered = classified_elements(responses, requests).filter("category = 'valid'") \
        .groupBy("request_id", "area").agg(F.collect_set("month").alias("_delivered"))
    replies = responses.groupBy("request_id").agg(F.count(F.lit(1)).alias("_replies"))
    all_rows = asked.join(delivered, ["request_id", "area"], "left").join(replies, "request_id", "left")
    missing = F.array_except("_asked", F.coalesce("_delivered", F.array().cast("array<string>")))
    out = all_rows.select("request_id", "model", "area", "year", F.coalesce("_replies", F.lit(0)).alias("replies"),
                          F.size("_asked").cast("bigint").alias("months_requested"),
                          (F.size("_asked") - F.size(missing)).cast("bigint").alias("months_delivered"),
                          missing.alias("missing_months"))
    return out.withColumn("status", F.when(F.size("missing_months") == 0, "complete").when(F.col("replies") == 0, "unanswered")
                          .when(F.col("months_delivered") == 0, "failed").otherwise("partial"))


# ---------------------------------------------------------------- ingestion of review replies

def normalize_review_batch(df: DataFrame, default_model: str = "unknown_model") -> DataFrame:
    """Review fields from a parsed reply object ``obj``: movie to the title (256
    characters), review to the text, ratings kept as raw text, and the model cut to
    64 characters (``default_model`` when it is missing). Any incoming id is dropped."""
    obj = F.col("obj")
    model = F.coalesce(F.col("model"), F.lit(default_model)) if "model" in df.columns else F.lit(default_model)
    out = df.withColumn("model", clip(model, 64)) \
            .withColumn("movie_title", clip(obj["movie"], 256)) \
            .withColumn("ratings", obj["ratings"]).withColumn("review_text", obj["review"])
    return out.drop("obj", "review_id")


def parse_review_replies(responses: DataFrame) -> DataFrame:
    """Replies with their JSON object parsed; ``_ok`` is false for replies without one."""
    text = strict_object_text(F.col("body"))
    parsed = responses.select("response_id", "run_id", "received_at", "body", "model",
                              text.isNotNull().alias("_ok"), parse_as_written(text, REVIEW_OBJECT).alias("obj"))
    return normalize_review_batch(parsed)


def review_reply_rows(responses: DataFrame, current_max_id: int | F.Column) -> DataFrame:
    """Stored review rows for every parseable reply; review ids continue after
    ``current_max_id`` in (received_at, response_id) order."""
    ok = parse_review_replies(responses).filter(F.col("_ok"))
    pos = global_position(ok, ["received_at", "response_id"], "_p")
    start = current_max_id if isinstance(current_max_id, F.Column) else F.lit(current_max_id)
    return pos.select((start + F.col("_p") + 1).cast("bigint").alias("review_id"), "run_id", "model",
                      "movie_title", "ratings", "review_text",
                      F.col("received_at").alias("inserted_at"), "response_id")


def quarantined_reviews(responses: DataFrame) -> DataFrame:
    """Replies with no parseable object, with their raw text."""
    return parse_review_replies(responses).filter(~F.col("_ok")) \
        .select("response_id", "run_id", "model", "received_at", "body")


def max_id(df: DataFrame, col: str) -> F.Column:
    """A one-value column expression: the largest ``col`` of ``df`` (0 when empty)."""
    m = df.agg(F.coalesce(F.max(col), F.lit(0)).alias("_m")).collect()[0]["_m"]
    return F.lit(int(m))


# ---------------------------------------------------------------- over a table folder

def price_prompts(spark: SparkSession, base: str) -> DataFrame:
    return price_prompt_rows(read_table(spark, base, "price_requests"))


def review_prompts(spark: SparkSession, base: str) -> DataFrame:
    return review_prompt_rows(read_table(spark, base, "movies"))


def classify_prices(spark: SparkSession, base: str) -> DataFrame:
    return price_categories(read_table(spark, base, "price_responses"),
                            read_table(spark, base, "price_requests"))


def price_rerun_plan(spark: SparkSession, base: str) -> DataFrame:
    return missing_months(read_table(spark, base, "price_responses"), read_table(spark, base, "price_requests"))

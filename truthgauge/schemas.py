"""Schemas of the stored tables and of the JSON replies.

Untrusted fields (replies, sheets, raw ratings) are read as text and converted
with ``try_cast`` so one bad value never fails a job.
"""

from pyspark.sql import types as T

PRICE_WRITES = T.StructType([
    T.StructField("write_id", T.LongType(), False),
    T.StructField("run_id", T.StringType(), False),
    T.StructField("month", T.StringType(), False),
    T.StructField("area", T.StringType(), True),
    T.StructField("model", T.StringType(), True),
    T.StructField("price_usd", T.LongType(), True),
    T.StructField("source", T.StringType(), True),
    T.StructField("source_used", T.BooleanType(), True),
    T.StructField("inserted_at", T.TimestampType(), False),
])

ACTUAL_PRICES = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("month", T.StringType(), False),
    T.StructField("area", T.StringType(), False),
    T.StructField("actual_price_usd", T.DecimalType(12, 2), False),
    T.StructField("data_source", T.StringType(), True),
    T.StructField("loaded_at", T.TimestampType(), False),
])

GENERATED_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType(), False),
    T.StructField("run_id", T.StringType(), False),
    T.StructField("model", T.StringType(), False),
    T.StructField("movie_title", T.StringType(), True),
    T.StructField("ratings", T.StringType(), True),
    T.StructField("review_text", T.StringType(), True),
    T.StructField("inserted_at", T.TimestampType(), False),
])

QUALITY_AUDIT = T.StructType([
    T.StructField("log_id", T.LongType(), False),
    T.StructField("run_id", T.StringType(), False),
    T.StructField("model", T.StringType(), True),
    T.StructField("area", T.StringType(), True),
    T.StructField("check_name", T.StringType(), False),
    T.StructField("records_checked", T.LongType(), True),
    T.StructField("records_failed", T.LongType(), True),
    T.StructField("failure_rate", T.DecimalType(7, 4), True),
    T.StructField("severity", T.StringType(), False),
    T.StructField("logged_at", T.TimestampType(), False),
])

STORED_TABLES = {
    "price_writes": PRICE_WRITES,
    "actual_prices": ACTUAL_PRICES,
    "generated_reviews": GENERATED_REVIEWS,
    "quality_audit": QUALITY_AUDIT,
}

# One element of a price reply, every leaf kept as text.
PRICE_ELEMENT = T.StructType([
    T.StructField("area", T.StringType(), True),
    T.StructField("month", T.StringType(), True),
    T.StructField("median_price_usd", T.StringType(), True),
])

# A review reply, every leaf kept as text.
REVIEW_OBJECT = T.StructType([
    T.StructField("movie", T.StringType(), True),
    T.StructField("model", T.StringType(), True),
    T.StructField("ratings", T.StringType(), True),
    T.StructField("review", T.StringType(), True),
])

"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII white space.
WORD = "[^\\x20\\x09-\\x0D]+"

# Rows handed to Python at once. Texts can be long, so a batch is counted in
# hundreds of rows instead of Spark's default of 10,000.
PYTHON_BATCH_ROWS = 512


def text_batches(spark: SparkSession) -> None:
    """Keep Arrow batches of texts small: lower the session's batch size when it is larger."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(key)) > PYTHON_BATCH_ROWS:
        spark.conf.set(key, str(PYTHON_BATCH_ROWS))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there, so
    later steps and lost executors do not repeat the work above it."""
    from ..operators.keys import materialize
    return materialize(df)


def unit_hash(*cols: Column) -> Column:
    """A repeatable number in [0, 1) drawn from the hash of ``cols``."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 40)) / F.lit(float(1 << 40))


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the ``part``-th of ``parts`` hash folds."""
    return F.crc32(doc_id.cast("string")) % parts == part


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")

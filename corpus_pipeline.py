"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before it kept and returns the documents
it keeps, with the same columns; the last returns packed training sequences:

language        documents in which no language can be told go; a missing lang is filled in
near-duplicates of each group of near-equal texts the one with the smallest id stays,
                and of rows that repeat a doc_id one
personal data   values are replaced by the name of their kind
source mix      sources are brought to their target weights by leaving out or repeating documents
packing         documents are tokenised and packed into sequences

Documents have the columns doc_id, text, lang, source and n_chars; further columns are
kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from truthgauge.llm import language_id, near_texts, packing, pii, source_mix
from truthgauge.llm.frames import stored
from truthgauge.operators.keys import bounded
from truthgauge.session import store_dir
from truthgauge.sources.tables import read_table, remove_folder


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents without a recognisable language: NULL texts and texts
    without letters. A document that does not name its language gets the one recognised.
    When no document names its language nothing is left out or filled in."""
    model = language_id.train(docs)
    if not model.languages:
        return docs
    rows = docs.select(F.struct(*docs.columns).alias("row"),
                       language_id.identify(model, F.col("text"), docs).alias("language"))
    known = {"lang": F.coalesce("row.lang", "language.lang")}
    return rows.filter(F.col("language.lang") != language_id.UNKNOWN).select(
        *[known.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def one_row_each(docs: DataFrame) -> DataFrame:
    """One row of each doc_id: that with the least text, then lang, source and n_chars.
    Rows without a doc_id stay."""
    repeated = stored(docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return docs
    order = F.struct("text", "lang", "source", "n_chars")
    single = (docs.join(bounded(repeated), "doc_id", "left_semi").groupBy("doc_id")
              .agg(F.min_by(F.struct(*docs.columns), order).alias("row")).select("row.*"))
    return docs.join(bounded(repeated), "doc_id", "left_anti").select(*docs.columns).unionByName(single)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-equal texts, after rows that repeat a
    doc_id are reduced to one."""
    docs = one_row_each(docs)
    classes = near_texts.near_duplicates(docs)
    dropped = stored(classes.filter("class_id <> doc_id").select("doc_id"))
    return docs.join(bounded(dropped), "doc_id", "left_anti").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts. No document is left out."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), pii.redacted(F.col("text"), docs).alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("text") == F.col("row.text"), F.col("row.n_chars"))
               .otherwise(F.length("text").cast("bigint"))}
    return rows.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights; a document can occur up to three times."""
    return source_mix.mixed(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them: one row per piece with its sequence and offset."""
    return packing.packed_documents(docs)


STAGES = [
    ("language", with_language),
    ("near-duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``. The result of each stage is
    written to a new folder of the session's store and read from there by the next, after
    which it is removed."""
    folder = f"{store_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if k:
            remove_folder(spark, f"{folder}/{k - 1}")
    return docs

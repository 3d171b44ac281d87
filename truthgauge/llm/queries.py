"""The corpus operators applied to the tables of a folder.

Each function takes a session and the folder of tables, works on the whole table
and returns one row per input item, with digests in place of long outputs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import store_dir
from ..sources.tables import read_table
from . import centroids, chat_format, language_id, near_texts, near_vectors, packing, pii, quality_model
from . import quality_rules, source_mix, target_sampling, token_counts, warc
from .frames import held_out


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: counts by kind and the positions found."""
    docs = read_table(spark, base, "documents", ["doc_id", "text"])
    found = docs.select("doc_id", pii.spans(F.col("text"), docs).alias("found"))
    all_spans = F.col("found")
    counts = [F.size(pii.of_kinds(all_spans, k)).cast("bigint").alias("n_" + k) for k in pii.BASE_KINDS]
    return found.select("doc_id", *counts, 
                        F.sha2(pii.listing(pii.of_kinds(all_spans, *pii.BASE_KINDS)), 256).alias("base_sha256"),
                        pii.listing(all_spans).alias("spans"),
                        F.array_max(F.transform("found", lambda s: s["score"])).alias("max_score"))


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = read_table(spark, base, "documents", ["doc_id", "source", "text"])
    return source_mix.copies(docs).select("doc_id", "size", "source_size", "target",
                                          (F.col("copies") * F.col("size")).alias("taken"))


LANGUAGE_FOLDS, LANGUAGE_TEST_FOLD = 4, 2


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document by a model that never saw a quarter of them."""
    docs = read_table(spark, base, "documents", ["doc_id", "text", "lang"])
    test = held_out(F.col("doc_id"), LANGUAGE_FOLDS, LANGUAGE_TEST_FOLD)
    model = language_id.train(docs.filter(~test))
    found = docs.select("doc_id", test.alias("held_out"),
                        language_id.identify(model, F.col("text"), docs).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score"))


QUALITY_FOLDS, QUALITY_TEST_FOLD = 5, 0
QUALITY_THRESHOLD = 0.3


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality of every document by a classifier that never saw the labels of a fifth of them."""
    docs = read_table(spark, base, "documents", ["doc_id", "text"])
    labels = read_table(spark, base, "labels", ["doc_id", "quality"])
    test = held_out(F.col("doc_id"), QUALITY_FOLDS, QUALITY_TEST_FOLD)
    model = quality_model.train(docs, labels.filter(~test))
    scored = docs.select("doc_id", test.alias("held_out"),
                         quality_model.quality(model, F.col("text"), docs).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def chat_training_texts(conversations: DataFrame) -> DataFrame:
    """What the formatted windows of each conversation hold when read back: its turns
    and the text that carries loss, as digests."""
    windows = chat_format.training_windows(conversations)
    turns = chat_format.read_turns(F.col("formatted"), F.col("n_repeated"))
    read = windows.select("conv_id", "window", turns.alias("turns"), F.length("formatted").alias("chars"),
                          chat_format.read_loss(F.col("formatted"), F.col("loss")).alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    # The digests are of whole conversations, so one row gathers the text of each.
    whole = read.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("window", lines.alias("turns"), "loss"))).alias("parts"))
    joined = lambda field: F.array_join(F.transform("parts", lambda p: p[field]), "")
    return whole.select("conv_id", "n_turns", F.sha2(joined("turns"), 256).alias("turns_sha256"),
                        F.length(joined("loss")).cast("bigint").alias("loss_chars"),
                        F.sha2(joined("loss"), 256).alias("loss_sha256"), "formatted_chars")


def rule_quality(spark: SparkSession, base: str) -> DataFrame:
    """Which documents the quality rules keep. Very short and very repetitive ones always
    go; of the others those that are more likely bad than good."""
    judged = quality_rules.judged(read_table(spark, base, "documents", ["doc_id", "text"]))
    failed = ((F.col("n_words") < quality_rules.MIN_WORDS)
              | (100 * F.col("n_repeat_words") > quality_rules.MAX_REPEATED_PCT * F.col("n_words")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.col("posterior") >= 0.5)).alias("kept"), "posterior")


def page_archives(spark: SparkSession, base: str) -> DataFrame:
    """Write every page to WARC archives in a new folder of the session's store, and
    report what the archives hold when read back."""
    path = f"{store_dir(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(read_table(spark, base, "pages", ["page_id", "url", "html"]), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents, tokenised and packed into training sequences."""
    return packing.packed_documents(read_table(spark, base, "documents", ["doc_id", "text"]))


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Links and groups of near-equal embeddings; the smallest id of a group is kept."""
    vectors = read_table(spark, base, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")
    found = near_vectors.linked_vectors(vectors)
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("component") == F.col("id")).alias("kept"))


def near_duplicate_texts(spark: SparkSession, base: str) -> DataFrame:
    """The class of near-equal texts and the number of links of every document."""
    found = near_texts.near_duplicates(read_table(spark, base, "documents", ["doc_id", "text"]))
    return found.withColumn("kept", F.col("class_id") == F.col("doc_id"))


TOKEN_LIMIT = 1024


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and which of them exceed a sequence."""
    docs = read_table(spark, base, "documents", ["doc_id", "text"])
    counted = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"),
                          token_counts.n_tokens(F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_like_documents(spark: SparkSession, base: str) -> DataFrame:
    """Draw the documents that read most like the benchmark's texts, with some chance for all."""
    return target_sampling.drawn(read_table(spark, base, "documents", ["doc_id", "text"]),
                                 read_table(spark, base, "benchmark", ["text"]))


def clustered_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The cluster of every complete embedding, with the clusters' inertia."""
    vectors = read_table(spark, base, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return centroids.clustered(vectors).withColumnRenamed("id", "vec_id")

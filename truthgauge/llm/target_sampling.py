"""Draw documents that read like a target text collection: importance resampling.

Features are the runs of words of a text, hashed into a fixed number of buckets. How
much more frequent a bucket is in the target texts than in all documents is its gain;
a document's weight is the mean gain of its features. Adding a fixed random number of
Gumbel shape to each weight and taking the highest sums draws documents without
replacement, with odds that follow their weights.

The hash is the CRC-32 of a feature. The distinct features of a batch are grouped by
length into matrices of bytes, and the checksums of a whole matrix are updated column
by column.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import global_position
from .frames import stored

BUCKETS = 10_000
WORDS_PER_FEATURE = 1    # features are runs of one word up to so many
MIN_WORDS = 20           # shorter documents are not drawn
SHARE_PCT = 10
SEED = 2024

BATCH_BYTES = 1 << 20
_LONG_FEATURE = 256      # longer features come alone, so a matrix of them would be one row

# Letters, digits and everything outside ASCII make words; in UTF-8 that is a set of bytes.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_BREAK = re.compile(rb"[^0-9a-z\x80-\xff]")


def _crc_table() -> np.ndarray:
    """The CRC-32 of each byte value, as the update of a checksum needs it."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def checksums(features: list[bytes]) -> np.ndarray:
    """The CRC-32 of each feature, as unsigned 32-bit numbers."""
    lengths = np.fromiter(map(len, features), np.int64, len(features))
    out = np.empty(len(features), np.uint32)
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order])) + 1
    for group in np.split(order, cuts) if len(order) else []:
        length = int(lengths[group[0]])
        if length > _LONG_FEATURE:
            out[group] = [zlib.crc32(features[i]) for i in group]
            continue
        matrix = np.frombuffer(b"".join([features[i] for i in group]), np.uint8).reshape(len(group), length)
        crc = np.full(len(group), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            crc = (crc >> np.uint32(8)) ^ _CRC[(crc ^ column) & np.uint32(0xFF)]
        out[group] = ~crc
    return out


def _word_lists(texts: Iterable[str | None], limit: int = BATCH_BYTES) -> Iterator[list[tuple[int, list[bytes]]]]:
    """Batches of (text number, words in lower case). Texts above ``limit`` bytes are
    continued in the next batch, cut between words."""
    batch: list[tuple[int, list[bytes]]] = []
    size = 0
    for i, text in enumerate(texts):
        data, start = (text or "").encode("utf-8").lower(), 0  # bytes have lower case in ASCII only
        while start < len(data) or start == 0:
            stop = _BREAK.search(data, start + limit) if len(data) - start > limit else None
            end = stop.start() if stop else len(data)
            batch.append((i, _WORD.findall(data, start, end)))
            size += end - start
            if size >= limit:
                yield batch
                batch, size = [], 0
            start = end + 1
    if batch:
        yield batch


def _buckets(texts: Iterable[str | None], buckets: int, longest: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each batch of pieces of texts: their text numbers, words and features, and the
    buckets of all features in order."""
    last: tuple[int, list[bytes]] = (-1, [])
    for batch in _word_lists(texts):
        features: list[bytes] = []
        pieces = np.zeros((3, len(batch)), np.int64)
        for k, (i, words) in enumerate(batch):
            before = last[1] if last[0] == i else []  # runs may begin in the text's piece before
            joined, own = [*before, *words], len(features)
            features += words
            for n in range(2, longest + 1):
                first = max(0, len(before) - n + 1)
                features += map(b" ".join, zip(*[joined[first + j:] for j in range(n)]))
            pieces[:, k] = i, len(words), len(features) - own
            last = (i, joined[max(0, len(joined) - longest + 1):])
        number = {f: k for k, f in enumerate(dict.fromkeys(features))}
        found = (checksums(list(number)) % np.uint32(buckets)).astype(np.int32)
        yield *pieces, found[np.fromiter(map(number.__getitem__, features), np.int64, len(features))]


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = WORDS_PER_FEATURE) -> np.ndarray:
    """How many features of all ``texts`` (column text) fall into each bucket. Every task
    sends one row per bucket."""
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for pdf in batches:
            for *_, found in _buckets(pdf["text"], buckets, longest):
                total += np.bincount(found, minlength=buckets)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": at, "n": total[at]})

    sums = texts.select("text").mapInPandas(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in sums.collect():  # at most one row per bucket
        out[row["bucket"]] = row["n"]
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the logarithm of how much more frequent each bucket is in the
    target than in the corpus, rounded down; every bucket counts one feature more."""
    size, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log(((t + 1) * (all_corpus + size)) / ((s + 1) * (all_target + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def drawn(docs: DataFrame, target: DataFrame, share_pct: int = SHARE_PCT, min_words: int = MIN_WORDS,
          buckets: int = BUCKETS, longest: int = WORDS_PER_FEATURE, seed: int = SEED) -> DataFrame:
    """Weigh each document of ``docs`` (doc_id, text) by its likeness to the texts of
    ``target`` (text) and draw ``share_pct`` percent of those with ``min_words`` words.

    Returns doc_id, n_features, weight, score and rank: 1 for the highest score, NULL for
    documents that are not drawn. NULL and empty texts have no features and weight 0.
    Equal scores go to the smaller doc_id. Repeated rows are documents of their own with
    equal scores. The random part depends on ``seed`` and doc_id only, so reruns agree.
    Without target texts all buckets are weighed against one feature each.
    """
    gain = gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    known = docs.sparkSession.sparkContext.broadcast(gain)  # one number per bucket

    @F.pandas_udf("n_features bigint, n_words bigint, weight bigint")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        total, words, number = np.zeros((3, len(texts)))  # whole numbers that doubles hold exactly
        for of, n_words, n_features, found in _buckets(texts, buckets, longest):
            total += np.bincount(np.repeat(of, n_features), known.value[found], len(texts))
            words += np.bincount(of, n_words, len(texts))
            number += np.bincount(of, n_features, len(texts))
        return pd.DataFrame({"n_features": number, "n_words": words,
                             "weight": np.floor_divide(total, np.maximum(number, 1))}).astype("int64")

    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296.0)))
    scored = stored(docs.select("doc_id", weigh.asNondeterministic()("text").alias("w")).select(
        "doc_id", "w.*", (F.col("w.weight") + F.coalesce(noise, F.lit(0))).cast("bigint").alias("score")))
    long_enough = F.col("n_words") >= min_words
    wanted = scored.filter(long_enough).count() * share_pct // 100
    placed = global_position(scored.filter(long_enough).withColumn("_low", -F.col("score")), ["_low", "doc_id"], "_place")
    rank = F.when(F.col("_place") < wanted, F.col("_place") + 1).cast("bigint")
    columns = ["doc_id", "n_features", "weight", "score"]
    return placed.select(*columns, rank.alias("rank")).unionByName(
        scored.filter(~long_enough).select(*columns, F.lit(None).cast("bigint").alias("rank")))


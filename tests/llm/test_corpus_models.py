"""Token counts, target sampling and centroid clusters against plain versions. All
texts and vectors are made up for the tests."""

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from truthgauge.llm import centroids, queries, target_sampling, token_counts

PIECES = ["a", "B", "é", "中", "1", "²", "'s", "don't", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "　",
          "​", "!", "<|endoftext|>", "😀", "\r\n", "\x00"]


def _odd_texts(n=300):
    rng = random.Random(1)
    long_text = " ".join(rng.choice(["word", "Wörter", "x1"]) + str(rng.randrange(5000)) for _ in range(40_000))
    return [None, "", " ", "\n\n", "same text", "same text", long_text, "no-blank" * 30_000,
            *("".join(rng.choice(PIECES) for _ in range(rng.randint(0, 60))) for _ in range(n))]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_counts_equal_the_tokenizer(spark, tokenizer, tmp_path):
    texts = _odd_texts()
    # A further column that is named like a result does no harm.
    spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, n_tokens string") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in queries.document_token_counts(spark, str(tmp_path)).collect()}
    for i, t in enumerate(texts):
        n = len(tokenizer.encode(t or "", add_special_tokens=False))
        assert tuple(found[i]) == (i, len((t or "").encode()), n, n > 1024)


def test_unremembered_parts_and_cut_texts_count_alike(tokenizer, monkeypatch):
    monkeypatch.setattr(token_counts, "KEPT_PARTS", 50)
    texts = [t or "" for t in _odd_texts(2000)[8:]]
    for limit in (1, 7, 40):
        pieces = itertools.groupby(itertools.chain(*token_counts.balanced(texts, limit)), key=lambda p: p[0])
        assert {i: "".join(p for _, p in group) for i, group in pieces} == dict(enumerate(texts))
    counter = token_counts.Counter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert counter.count(texts) == [len(e) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError, match="no plain byte-level"):
        token_counts.Counter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _features(text, longest=1):
    words = WORD.findall((text or "").translate(LOWER))
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)


def _drawn(docs, target, longest, buckets=10_000, min_words=20, share=10):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    own = {i: _features(t, longest) for i, t in docs.items()}
    s, t = Counter(bucket(f) for fs, _ in own.values() for f in fs), Counter(bucket(f) for x in target for f in _features(x, longest)[0])
    n_s, n_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (n_s + buckets) / ((s[b] + 1) * (n_t + buckets))))
    out = {}
    for i, (fs, _) in own.items():
        weight = sum(gain(bucket(f)) for f in fs) // len(fs) if fs else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    order = sorted((-out[i][2], i) for i, (_, words) in own.items() if words >= min_words)
    for place, (_, i) in enumerate(order[:share * len(order) // 100]):
        out[i][3] = place + 1
    return {i: tuple(v) for i, v in out.items()}


def _corpus():
    rng = random.Random(4)
    words = [*"abcdefghij", "Émile", "naïve", "X9", "中文", "long" * 90]
    texts = [None, "", "...", "One", *(" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(200))]
    texts += [texts[10]] * 5 + [", ".join(rng.choices(words, k=20_000))]
    return dict(enumerate(texts)), [" ".join(rng.choices(words[5:], k=50)) for _ in range(5)]


@pytest.mark.parametrize("longest", [1, 3])
def test_target_sampling_equals_the_plain_version(spark, monkeypatch, longest):
    docs, target = _corpus()
    rows = spark.createDataFrame([(i, t, "x") for i, t in docs.items()], "doc_id bigint, text string, score string")
    found = target_sampling.drawn(rows, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()} == _drawn(docs, target, longest)


def test_features_do_not_depend_on_where_long_texts_are_cut(monkeypatch):
    texts = [t for t in _corpus()[0].values()]
    whole = [np.sort(f) for *_, f in target_sampling._buckets(texts, 997, 3)]
    cut = target_sampling._word_lists
    monkeypatch.setattr(target_sampling, "_word_lists", lambda t: cut(t, 64))
    parts = [f for *_, f in target_sampling._buckets(texts, 997, 3)]
    assert len(parts) > 100
    assert (np.sort(np.concatenate(parts)) == np.sort(np.concatenate(whole))).all()


def test_checksums():
    rng = random.Random(2)
    features = [rng.randbytes(rng.choice([1, 2, 3, 7, 30, 300])) for _ in range(500)]
    assert target_sampling.checksums(features).tolist() == [zlib.crc32(f) for f in features]
    assert target_sampling.checksums([]).tolist() == []


def test_sampling_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    assert target_sampling.drawn(docs.limit(0), docs).count() == 0
    assert target_sampling.drawn(docs, docs.limit(0)).select("n_features", "rank").collect() == [(2, None)]


def _plain_clusters(vectors, k, rounds):
    ids = list(vectors)
    x = np.array([[math.floor(256 * float(v)) for v in vectors[i]] for i in ids], np.int64)
    first = sorted(range(len(ids)), key=lambda n: (hashlib.sha256(f"2:{ids[n]}".encode()).hexdigest(), x[n].tolist()))
    c = x[first[:k]].copy()
    nearest = lambda: ((x[:, None] - c[None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        own = nearest().argmin(axis=1)
        for j in set(own.tolist()):
            c[j] = x[own == j].sum(axis=0) // (own == j).sum()
    d = nearest()
    own, least = d.argmin(axis=1), d.min(axis=1)
    digest = [hashlib.sha256(",".join(map(str, r)).encode()).hexdigest() for r in c.tolist()]
    return {i: (int(a), int(b), int(least[own == a].sum()), int(least.sum()), digest[a]) for i, a, b in zip(ids, own, least)}


@pytest.mark.parametrize("kind", ["spread", "copies", "few", "flat"])
def test_clusters_equal_the_plain_version(spark, kind):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(400, 8)) * (1, 1, 1, 1, 5, 50, 0.01, 1000) + 3
    if kind == "copies":     # equal distances: ties go to the smaller cluster
        x = np.round(x[rng.integers(0, 12, 400)])
    if kind == "few":
        x = x[:5]
    if kind == "flat":       # all vectors on one line
        x = np.outer(np.arange(400), np.ones(8))
    good = dict(enumerate(x.tolist()))
    odd = [None, [], [1.0] * 7, [1.0] * 9, [None] + [1.0] * 7, [float("nan")] + [1.0] * 7, [float("-inf")] * 8, [1e300] * 8]
    rows = [*good.items(), *((1000 + i, v) for i, v in enumerate(odd))]
    df = spark.createDataFrame(rows, "id bigint, vector array<double>").withColumn("cluster", F.lit("x"))
    found = centroids.clustered(df, clusters=10, rounds=4, dimensions=8, pivots=5).collect()
    assert {r.id: tuple(r)[1:] for r in found} == _plain_clusters(good, 10, 4)


def test_bounds_keep_the_nearest_and_rule_out_others():
    rng = np.random.default_rng(7)
    near = rng.normal(size=(20, 64)) * 200
    x = np.floor(near[rng.integers(0, 20, 2000)] + rng.normal(size=(2000, 64)) * 20).astype(np.int64)
    c = np.floor(near).astype(np.int64)
    simplex = centroids.Simplex(c[:16])
    possible = centroids.candidates(simplex.apexes(x), simplex.apexes(c))
    best = ((x[:, None] - c[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert possible[np.arange(2000), best].all()
    assert possible.sum() < 0.3 * possible.size


def test_clusters_of_nothing(spark):
    empty = spark.createDataFrame([], "id bigint, vector array<float>")
    assert centroids.clustered(empty).collect() == []

"""Operators on texts against brute-force versions. All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from truthgauge.llm import language_id, links, near_texts, near_vectors, pii, quality_model, quality_rules, source_mix

DOCS = "doc_id bigint, text string, source string, lang string, n_chars string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7)))
    out = [None, "", "  \n ", "one", "one", "a b c", "a b c"]
    for size in (5, 12, 40, 80, 400):
        words = [word() for _ in range(size)]
        out.append(" ".join(words))
        for changes in (0, 1, 1, 2, 6):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(size)] = word()
            out.append(" ".join(copy))
    out.append(" ".join(word() for _ in range(30_000)))  # very long
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", None, "x") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, DOCS)


def _groups(ids, pairs):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_near_duplicate_texts_equal_all_pairs(docs):
    sets = {}
    for r in docs.collect():
        w = WORD.findall(r.text or "")
        sets[r.doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and
             len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    links, classes = Counter(x for p in pairs for x in p), _groups(sets, pairs)
    found = {r.doc_id: r for r in near_texts.near_duplicates(docs).collect()}
    assert {i: (r.n_links, r.class_id) for i, r in found.items()} == {i: (links[i], classes[i]) for i in sets}


def test_a_large_group_of_near_copies_is_linked_completely(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(250):
        copy = list(words)
        copy[rng.randrange(120)] = f"x{i}"
        rows.append((i, " ".join(copy)))
    found = near_texts.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.class_id for r in found} == {0}
    assert {r.n_links for r in found} == {249}


def test_pairs_near_the_limit_are_found(spark):
    """1,000 pairs of made-up texts whose similarity is 0.81."""
    rng = random.Random(9)
    rows = []
    for k in range(1000):
        words = [f"w{rng.randrange(10**9)}" for _ in range(204)]  # 200 runs of five words
        changed = words[:-21] + [f"x{rng.randrange(10**9)}" for _ in range(21)]
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(changed))]
    assert 179 / 221 > 0.8
    found = near_texts.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sum(r.n_links for r in found) >= 2 * 990
    assert all(r.class_id in (r.doc_id, r.doc_id - 1) for r in found)


def test_long_members_are_dealt_over_more_blocks(spark):
    rows = spark.createDataFrame([(1, i, 10 if i else 1000) for i in range(50)], "bucket int, id bigint, size bigint")
    dealt = links.dealt(rows, weight="size", block_weight=300).collect()
    blocks = {r.own for r in dealt}
    assert len(blocks) == 5
    meets = {(a.id, b.id) for a in dealt for b in dealt if (a.low, a.high) == (b.low, b.high)}
    assert meets == {(a, b) for a in range(50) for b in range(50)}


def test_empty_tables(spark, docs):
    empty = docs.limit(0)
    assert near_texts.near_duplicates(empty).count() == 0
    assert source_mix.copies(empty).count() == 0
    assert quality_rules.judged(empty).count() == 0
    assert language_id.train(empty).languages == []


def test_near_duplicate_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(20, 16))
    vectors = [(base[i % 20] + rng.normal(size=16) * 0.03 * (i % 5)).tolist() for i in range(300)]
    rows = [(i, v, i % 20 % 3) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15, []]
    rows += [(300 + i, v, 1) for i, v in enumerate(odd)] + [(310, vectors[0], None)]
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    pairs = [(a, b) for a in range(300) for b in range(a + 1, 300)
             if rows[a][2] == rows[b][2] and float(x[a] @ x[b]) >= 0.98]
    links, classes = Counter(i for p in pairs for i in p), _groups([r[0] for r in rows], pairs)
    found = near_vectors.linked_vectors(spark.createDataFrame(rows, "id bigint, vector array<double>, label int")).collect()
    assert len(pairs) > 300
    missed = sum(links.values()) - sum(r.n_links for r in found)
    assert 0 <= missed <= 0.01 * sum(links.values())
    assert all(r.n_links <= links[r.id] for r in found)
    assert sum(r.component != classes[r.id] for r in found) <= 3


def test_vectors_with_a_common_direction_stay_apart_in_the_index(spark):
    """Made-up vectors with a mean cosine of 0.7, a tenth of them near copies of others just above the limit."""
    rng = np.random.default_rng(6)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    x = unit(unit(rng.normal(size=(3000, 64))) * np.sqrt(0.3) + unit(rng.normal(size=64)) * np.sqrt(0.7))
    away = rng.normal(size=(300, 64))
    away = unit(away - (away * x[:300]).sum(axis=1, keepdims=True) * x[:300])
    x[300:600] = 0.981 * x[:300] + np.sqrt(1 - 0.981 ** 2) * away
    sizes = Counter(k for own in near_vectors.PivotIndex(x, 64).lists(x) for k in own)
    assert max(sizes.values()) <= 0.04 * len(x)
    found = near_vectors.linked_vectors(spark.createDataFrame([(i, v, 1) for i, v in enumerate(x.tolist())],
                                                              "id bigint, vector array<double>, label int")).collect()
    near = np.triu(x @ x.T >= 0.98, 1).sum()
    assert near >= 300 and 0.98 * 2 * near <= sum(r.n_links for r in found) <= 2 * near


def test_equal_and_extreme_vectors(spark):
    small, large = [1e-200, 2e-200, 0.0], [1e200, 2e200, 0.0]
    rows = [(i, [1.0, 2.0, 3.0], 1, "x") for i in range(50)] + [(50, [3.0, 2.0, 1.0], 1, "x"), (50, [3.0, 2.0, 1.0], 1, "y")]
    rows += [(60, small, 1, "x"), (61, large, 1, "x"), (62, large, 2, "x"), (63, [1.0], 1, "x"), (64, [2.0], 1, "x")]
    df = spark.createDataFrame(rows, "id bigint, vector array<double>, label int, copies string")
    found = {r.id: (r.n_links, r.component) for r in near_vectors.linked_vectors(df).collect()}
    assert all(found[i] == (49, 0) for i in range(50))
    assert [found[i] for i in (50, 60, 61, 62, 63, 64)] == [(0, 50), (1, 60), (1, 60), (0, 62), (1, 63), (1, 63)]
    assert near_vectors.linked_vectors(df).count() == len(rows)
    assert near_vectors.linked_vectors(df.limit(0)).count() == 0


BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _plain_spans(text):
    for kind, pattern in BASE.items():
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and pii.luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                yield kind, *m.span()


def test_base_spans_equal_the_plain_patterns():
    # Invented values and random strings of the characters that the patterns use.
    rng = random.Random(2)
    texts = ["mail a.b@c.de, x@y, é@a.b.c.d@e.f", "4111 1111 1111 1111 and 4111-1111-1111-1112", "1.2.3.4.5.6.7.8 300.1.1.1",
             "+49 (30) 1234-5678. +1", "007.0.0.1"]
    texts += ["".join(rng.choice("ab@@.1234567890 +-()é") for _ in range(60)) for _ in range(2000)]
    for t in texts:
        found = [s[:3] for s in pii.find_spans(t) if s[0] in pii.BASE_KINDS]
        assert found == list(_plain_spans(t)), t


def test_other_kinds_need_checks_or_context():
    kinds = lambda t: [s[0] for s in pii.find_spans(t)]
    assert kinds("IBAN DE89 3704 0044 0532 0130 00") == ["iban"]
    assert kinds("IBAN DE88 3704 0044 0532 0130 00") == []
    assert kinds("phone: 030 1234 5678") == ["local_phone"]
    assert kinds("between 030 1234 5678") == []
    assert pii.redact("write to a@b.com now") == "write to <email> now"
    assert pii.redact(None) is None and pii.redact("") == ""


def test_account_numbers_end_where_their_country_says():
    # Published sample numbers in invented sentences.
    german, british, norwegian = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"
    for text in (f"IBAN {german} BIC COBADEFFXXX", f"{british} EUR 100", f"{norwegian} 12 34 A B C", f"REF AB12 {german} 7",
                 f"{german} {british} {norwegian} OK", f"{german.replace(' ', '')} {british.replace(' ', '')} X1"):
        numbers = [n for n in (german, british, norwegian) for n in (n, n.replace(" ", "")) if n in text]
        assert [text[a:b] for kind, a, b, _ in pii.find_spans(text) if kind == "iban"] == numbers, text
    assert pii.redact(f"IBAN {german} BIC COBADEFFXXX") == "IBAN <iban> BIC COBADEFFXXX"


def test_source_mix_reaches_targets(spark):
    rng = random.Random(4)
    rows = [(i, " ".join("w" * rng.randint(1, 60)), s, None, "x")
            for i, s in enumerate(rng.choices([None, "a", "b", "c", "é"], [50, 20, 3, 20, 7], k=3000))]
    rows += [(9001, None, "a", None, "x"), (9002, "", "empty", None, "x")]
    docs = spark.createDataFrame(rows, DOCS)
    out = source_mix.copies(docs).collect()
    sizes = Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len(WORD.findall(text or ""))
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, targets = {s: i % 3 + 1 for i, s in enumerate(names)}, dict.fromkeys(names, 0.0)
    free, left = set(names), float(sum(sizes.values()))
    while free:  # share the rest by weight; sources above their limit stop there
        level = left / sum(weights[s] for s in free)
        over = {s for s in free if level * weights[s] >= 3 * sizes[s]}
        for s in over or free:
            targets[s] = 3.0 * sizes[s] if over else level * weights[s]
        left -= sum(targets[s] for s in over)
        free = free - over if over else set()
    taken = Counter()
    for r in out:
        assert r.copies <= 3 and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
        taken[r.source] += r.copies * r.size
    for s in names:
        assert abs(taken[s] - targets[s]) <= 60
    assert sorted(source_mix.copies(docs.repartition(7)).collect()) == sorted(out) or \
        {r.doc_id: r.copies for r in source_mix.copies(docs.repartition(7)).collect()} == {r.doc_id: r.copies for r in out}
    assert source_mix.mixed(docs).columns == docs.columns
    assert source_mix.mixed(docs).count() == sum(r.copies for r in out)



def test_documents_are_drawn_by_their_size(spark):
    """Two made-up sources: of the first a third of the words is drawn, of the second nothing is left over."""
    sizes = [5, 10, 20, 40, 500]
    rows = [(i, "w " * sizes[i % 5], "a", None, "x") for i in range(10_000)] + [(-i, "w " * 115, "b", None, "x") for i in range(1, 10_001)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("size", F.lit("other"))
    out = source_mix.copies(docs, weights=(1.0, 2.0))
    assert out.columns == ["doc_id", "text", "source", "lang", "n_chars", "size", "source_size", "target", "copies"]
    share = {r.size: r.share for r in out.filter("source = 'a'").groupBy("size").agg(F.avg("copies").alias("share")).collect()}
    # 2000 documents of each size: the rest, two thirds of all words, splits by size squared.
    rest, squares = 2000 * sum(sizes) * 2 / 3, 2000 * sum(n * n for n in sizes)
    rate = rest / squares
    if rate * 500 >= 1:
        rate = (rest - 2000 * 500) / (squares - 2000 * 500 ** 2)
    for n in sizes:
        assert share[n] == pytest.approx(min(1.0, rate * n), abs=0.04)


def test_rules_earn_their_weight(spark):
    """Made-up votes: the last rule objects to a quarter of all texts, otherwise flawless
    ones; the first objects to few, with or without others."""
    votes = lambda *bad: [-1 if k in bad else 1 for k in range(6)]
    rows = [votes()] * 680 + [votes(5)] * 250 + [votes(0)] * 30 + [votes(0, 1, 2)] * 40
    model = quality_rules.estimate(spark.createDataFrame([(v,) for v in rows], "votes array<int>"), 6)
    cases = spark.createDataFrame([(k, v) for k, v in enumerate([votes(), votes(5), votes(0), votes(0, 1, 2), [0] * 6])],
                                  "id int, votes array<int>")
    p = [r.p for r in cases.orderBy("id").select(model.probability(F.col("votes")).alias("p")).collect()]
    assert p[0] > 0.9 and p[1] > 0.5 and p[2] < 0.5 and p[3] < 0.01 and p[4] > 0.5
    nothing = quality_rules.estimate(cases.select("votes").limit(0), 6)
    assert 0 < nothing.good < 1


def test_language_and_quality_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    test = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    model = language_id.train(docs.filter(~test))
    rows = docs.filter(test).select("lang", language_id.identify(model, F.col("text"), docs).alias("p")).collect()
    assert sum(r.lang == r.p.lang for r in rows) >= 0.97 * len(rows)
    assert model.predict([None, "", "12 !"])[0] == ["und"] * 3
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    judge = quality_model.train(docs, labels.filter(~test))
    rows = docs.filter(test).join(labels, "doc_id").select("quality", quality_model.quality(judge, F.col("text"), docs).alias("p")).collect()
    assert sum((r.p >= 0.3) == (r.quality == 1) for r in rows) >= 0.93 * len(rows)
    assert 0 <= judge.score([None])[0] <= 1


def test_measures_equal_plain_counts(docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    extra = {900: "a b c d e f a b c d e f a b c d e", 901: "x\nx\n \n \ny # $", 902: "<p>|&</p> " * 9}
    more = docs.sparkSession.createDataFrame(list(extra.items()), "doc_id bigint, text string")
    for r in quality_rules.measures(docs.select("doc_id", "text").unionByName(more)).collect():
        text = {**texts, **extra}[r.doc_id]
        w, seen, repeated = WORD.findall(text), defaultdict(list), set()
        for i in range(len(w) - 4):
            seen[tuple(w[i:i + 5])].append(i)
        for at in seen.values():
            repeated.update(i + k for i in at if len(at) > 1 for k in range(5))
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_digest_of_no_spans():
    assert hashlib.sha256(b"").hexdigest().startswith("e3b0c442") and pii.find_spans(None) == []

"""Quality rules as weak supervision.

Each rule votes that a document is good (1) or bad (-1), or abstains (0). Expectation
maximisation estimates from the votes alone how each rule votes on good and on bad
documents, and a document's posterior probability of being good weighs its votes by
that. So an objection counts as much as the rule that raises it has earned. Everything here is
a DataFrame expression; the estimation reads the counts of vote patterns, of which
there are at most 3 to the power of the number of rules.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import stored

WINDOW = 5  # words in a repeated run
SYMBOLS = "#*$%&|<>"
_BLANKS = " \t\n\x0b\f\r"
MIN_WORDS = 10
MAX_REPEATED_PCT = 20


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a run of WINDOW words which the text holds twice or more.

    Runs are compared by 64-bit hashes. Of the runs in order of their hash, those
    equal to a neighbour are repeated; their positions, in order, then cover
    min(WINDOW, distance to the next) words each.
    """
    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        def positions(runs: Column) -> Column:
            same = F.transform(runs, lambda r, k: F.when(
                F.coalesce(r["h"] == F.get(runs, k - 1)["h"], F.lit(False))
                | F.coalesce(r["h"] == F.get(runs, k + 1)["h"], F.lit(False)), r["i"]))
            return F.sort_array(F.array_compact(same))
        def total(at: Column) -> Column:
            spans = F.transform(at, lambda p, k: F.least(F.lit(WINDOW), F.get(at, k + 1) - p))
            return F.aggregate(spans, F.lit(0), lambda a, b: a + b)
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _let(_let(ordered, positions), total)) \
                .otherwise(F.lit(0))

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    return F.when(F.size(words) > WINDOW, _let(hashes, covered)).otherwise(F.lit(0))


def measures(docs: DataFrame) -> DataFrame:
    """Counts of every whole text (doc_id, text); a NULL text is empty.

    n_words; word_chars (code points in words); n_symbols; n_dup_lines (lines with a
    word, equal to an earlier line); n_repeat_words (words in runs of five that occur
    twice or more); n_lines (lines with a word); n_upper and n_stops (ASCII capitals
    and sentence ends).
    """
    text = F.coalesce("text", F.lit(""))
    # Arrays of words and lines are made once per text and counted in place.
    words = _let(F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), ""),
                 lambda w: F.struct(F.size(w).alias("all"), F.length(F.array_join(w, "")).alias("chars"),
                                    _repeated_words(w).alias("repeated")))
    lines = _let(F.filter(F.split(text, "\n"), lambda x: F.length(F.trim(x, F.lit(_BLANKS))) > 0),
                 lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct")))
    rows = docs.select("doc_id", text.alias("_text"), words.alias("_words"), lines.alias("_lines"))
    count = lambda chars: F.regexp_count("_text", F.lit(f"[{chars}]"))
    return rows.select(
        "doc_id", F.col("_words.all").cast("bigint").alias("n_words"),
        F.col("_words.chars").cast("bigint").alias("word_chars"),
        count(SYMBOLS).cast("bigint").alias("n_symbols"),
        (F.col("_lines.all") - F.col("_lines.distinct")).cast("bigint").alias("n_dup_lines"),
        F.col("_words.repeated").cast("bigint").alias("n_repeat_words"),
        F.col("_lines.all").alias("n_lines"),
        count("A-Z").alias("n_upper"), count(".!?").alias("n_stops"))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rules() -> dict[str, Column]:
    """The votes over ``measures``; documents without words only get the first one."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    some = F.col("n_words") > 0
    per_word = lambda c: F.col(c) / n
    return {
        "length": _vote(F.col("n_words") >= 20, F.col("n_words") < MIN_WORDS),
        "symbols": _vote(some & (per_word("n_symbols") <= 0.05), per_word("n_symbols") > 0.3),
        "repeats": _vote(some & (per_word("n_repeat_words") <= 0.05),
                         100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words")),
        "lines": _vote(some & (F.col("n_dup_lines") <= 0.1 * F.col("n_lines")),
                       F.col("n_dup_lines") > 0.5 * F.col("n_lines")),
        "word_length": _vote(some & per_word("word_chars").between(3, 10), some & ~per_word("word_chars").between(2, 15)),
        "capitals": _vote(some & (F.col("n_upper") <= 0.15 * F.col("word_chars")),
                          F.col("n_upper") > 0.5 * F.col("word_chars")),
        "sentences": _vote(some & per_word("n_stops").between(0.01, 0.4), per_word("n_stops") > 0.8),
    }


@dataclass
class RuleModel:
    """The share of good documents, and for each rule the share of its votes that are
    objections, on good documents and on bad ones."""

    good: float
    objects: list[tuple[float, float]]

    def probability(self, votes: Column) -> Column:
        """The posterior probability that a document with this array of votes is good."""
        weights = F.array(*[F.struct(F.lit(math.log((1 - g) / (1 - b))).alias("approves"),
                                     F.lit(math.log(g / b)).alias("objects")) for g, b in self.objects])
        heard = F.zip_with(votes, weights, lambda v, w: F.when(v == 1, w["approves"]).when(v == -1, w["objects"])
                           .otherwise(0.0))
        odds = F.aggregate(heard, F.lit(math.log(self.good / (1 - self.good))), lambda x, y: x + y)
        return 1 / (1 + F.exp(-odds))


# What is believed before any document is seen: rules seldom object to good documents,
# while a bad document breaks some of them. Each belief counts as much as so many times
# the documents at hand. A rule that objects to a few percent of documents, mostly alone,
# keeps its weight; one that objects to a fifth of otherwise clean ones loses it.
_GOOD, _ON_GOOD, _ON_BAD = 0.8, 0.001, 0.25
_TRUST_GOOD, _TRUST_ON_GOOD, _TRUST_ON_BAD = 10.0, 3.0, 1.0


def estimate(votes: DataFrame, n_rules: int, rounds: int = 30) -> RuleModel:
    """Expectation maximisation over the column ``votes``: an array of one vote per rule,
    a row per document."""
    patterns = stored(votes.groupBy("votes").agg(F.count(F.lit(1)).alias("_n")).coalesce(1))
    share = lambda part, whole, prior, weight: (part + weight * prior) / (whole + weight)
    model = RuleModel(_GOOD, [(_ON_GOOD, _ON_BAD)] * n_rules)
    for _ in range(rounds):
        by_rule = patterns.select("_n", model.probability(F.col("votes")).alias("_p"),
                                  F.posexplode("votes").alias("rule", "vote"))
        good, bad, objects = F.col("_n") * F.col("_p"), F.col("_n") * (1 - F.col("_p")), F.col("vote") == -1
        rows = sorted(by_rule.groupBy("rule").agg(
            F.sum(good).alias("good"), F.sum(bad).alias("bad"),
            F.sum(good * F.abs("vote")).alias("votes_good"), F.sum(bad * F.abs("vote")).alias("votes_bad"),
            F.sum(F.when(objects, good).otherwise(0.0)).alias("objects_good"),
            F.sum(F.when(objects, bad).otherwise(0.0)).alias("objects_bad")).collect())  # a row per rule
        if not rows:
            return model  # no documents
        n = rows[0].good + rows[0].bad
        before, model = model, RuleModel(share(rows[0].good, n, _GOOD, _TRUST_GOOD * n),
                                          [(share(r.objects_good, r.votes_good, _ON_GOOD, _TRUST_ON_GOOD * n),
                                            share(r.objects_bad, r.votes_bad, _ON_BAD, _TRUST_ON_BAD * n)) for r in rows])
        if max(abs(x - y) for old, new in zip(before.objects, model.objects) for x, y in zip(old, new)) < 1e-4:
            break
    return model


def judged(docs: DataFrame) -> DataFrame:
    """``measures`` of each document, its votes in the order of ``rules`` and
    ``posterior``: the probability that it is good."""
    # The measures are stored, so that the texts are read once.
    voted = stored(measures(docs)).withColumn("votes", F.array(*rules().values()))
    return voted.withColumn("posterior", estimate(voted, len(rules())).probability(F.col("votes")))

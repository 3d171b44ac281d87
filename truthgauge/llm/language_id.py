"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the hashed n-grams of labelled texts per language. The table of
log probabilities (languages x buckets) goes to every task, which scores whole
texts in NumPy batches: a text's score for a language is the sum of the table's
values at its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrays import Grams, slices
from .frames import text_batches, unit_hash

UNKNOWN = "und"
ORDERS = (1, 2, 3)
BITS = 16
# Labelled documents per language that training reads (about; drawn by hash).
SAMPLE_PER_LANGUAGE = 2_000
_TRAIN_TASKS = 8


def _grams(texts: Sequence[str]) -> Grams:
    return Grams([t.lower() for t in texts], max(ORDERS))


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """``languages`` in order, their log priors, and log probabilities by n-gram bucket."""

    languages: list[str]
    prior: np.ndarray
    table: np.ndarray  # languages x buckets, float32

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability;
        ``und`` with 0 for a NULL text and for one without a letter."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        rows = [i for i, t in enumerate(texts) if t is not None and has_letter(t)]
        if not self.languages:
            return names, scores
        known = [texts[i] for i in rows]
        for part in slices(known):
            grams = _grams(known[part])
            ll = np.tile(self.prior, (len(grams.lengths), 1))
            for n in ORDERS:
                ids = grams.ids(n, BITS)
                for k, table in enumerate(self.table):
                    ll[:, k] += grams.sums(table[ids])
            best = ll.argmax(axis=1)
            p = 1.0 / np.exp(ll - ll.max(axis=1, keepdims=True)).sum(axis=1)
            for i, b, q in zip(rows[part], best, p):
                names[i], scores[i] = self.languages[b], q
        return names, scores


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, smoothing: float = 0.1) -> LanguageModel:
    """Fit the model on rows (doc_id, text, lang).

    Rows without a text or language are left out. Of a language with more than
    ``per_language`` rows about so many are read, drawn by the hash of doc_id.
    Without any row the model knows no language and predicts ``und``.
    """
    text_batches(labelled.sparkSession)
    rows = labelled.select("doc_id", "text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}  # a row per language
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((0, 1 << BITS), np.float32))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, per_language / sizes[k])])
    sample = rows.filter(unit_hash(F.col("doc_id"), F.lit("language")) < share[F.col("lang")])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for pdf in batches:
            for lang, texts in pdf.groupby("lang")["text"]:
                counts = total.setdefault(lang, np.zeros(1 << BITS, np.int64))
                texts = list(texts)
                for part in slices(texts):
                    grams = _grams(texts[part])
                    for n in ORDERS:
                        counts += np.bincount(grams.inside(grams.ids(n, BITS)), minlength=1 << BITS)
        yield pd.DataFrame({"lang": list(total), "counts": [c.tobytes() for c in total.values()]})

    counts = {k: np.full(1 << BITS, smoothing) for k in languages}
    parts = sample.select("lang", "text").repartition(_TRAIN_TASKS).mapInPandas(count, "lang string, counts binary")
    for r in parts.toLocalIterator():  # at most _TRAIN_TASKS rows per language
        counts[r.lang] += np.frombuffer(r.counts, np.int64)
    table = np.array([np.log(counts[k] / counts[k].sum()) for k in languages], np.float32)
    total = sum(sizes.values())
    return LanguageModel(languages, np.log([sizes[k] / total for k in languages]), table)


def identify(model: LanguageModel, text: Column, df: DataFrame) -> Column:
    """A column struct<lang, score> for the texts of ``df``: see ``LanguageModel.predict``."""
    spark = df.sparkSession
    text_batches(spark)
    shared = spark.sparkContext.broadcast(model)  # languages x 65,536 numbers

    @F.pandas_udf("lang string, score double")
    def score(texts: pd.Series) -> pd.DataFrame:
        names, scores = shared.value.predict(list(texts))
        return pd.DataFrame({"lang": names, "score": scores})

    # Marked as not repeatable so that filters do not evaluate it a second time.
    return score.asNondeterministic()(text)

"""Near-duplicate vectors by a pivot-permutation index.

A vector is described by its nearest pivots (reference vectors) in order. Inverted
lists hold the vectors by the pivots that they share: one list for every combination
of ``SHARED`` of a vector's ``NEAREST`` pivots, so that exactly the vectors with that
many pivots in common meet. Their cosine is then computed.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import stored, unit_hash
from .links import LINKS, Rows, compare, components, counted, dealt

NEAREST, SHARED = 5, 2
MIN_PIVOTS, MAX_PIVOTS = 64, 1024
PIVOT_SAMPLE = 8_192      # vectors from which pivots are chosen
MIN_COSINE = 0.98


class PivotIndex:
    """Pivots for vectors of one length, and the inverted lists that a vector belongs to.

    Vectors often share a common direction, which would put the same pivots nearest to
    all of them. So the sample's mean is taken off before pivots are chosen and ranked.
    Each pivot is the vector of the sample least similar to those before it.
    """

    def __init__(self, sample, count: int):
        unit = _units(sample)
        self.mean = unit.mean(axis=0)
        unit = unit - self.mean
        norm = np.sqrt((unit * unit).sum(axis=1))
        unit = unit[norm > 1e-6] / norm[norm > 1e-6, None]
        chosen: list[int] = []
        closest = np.full(len(unit), -1.0)  # cosine of each vector with its nearest pivot
        while len(chosen) < min(count, len(unit)):
            chosen.append(int(closest.argmin()))
            closest = np.maximum(closest, unit @ unit[chosen[-1]])
            closest[chosen[-1]] = 2.0
        self.pivots = unit[chosen]

    def lists(self, vectors) -> list[list[int]]:
        """Numbers of the inverted lists of each vector: one for every ``SHARED`` of its nearest pivots."""
        ranked = np.argsort(-((_units(vectors) - self.mean) @ self.pivots.T), axis=1, kind="stable")
        nearest = np.sort(ranked[:, :NEAREST], axis=1)
        size = min(SHARED, nearest.shape[1])
        return [[sum(p << (12 * k) for k, p in enumerate(c)) for c in combinations(row, size)]
                for row in nearest.tolist()]


def linked_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links between vectors given as (id, vector, label): cosine of ``min_cosine`` or
    more under equal labels.

    Returns id, n_links (other vectors linked directly) and component (the smallest id
    reachable by links) for every row. Vectors that are NULL, empty, zero, or hold NULL
    or non-finite numbers link with nothing, nor do those without a label; vectors of
    different length never link. Rows that repeat an id are one vector, the smallest by
    label and numbers. Other columns are ignored.
    """
    numbers = F.transform("vector", lambda x: x.cast("double"))
    largest = F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double"))))  # NaN counts as the largest
    usable = vectors.filter(F.col("label").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
                            & (largest > 0) & (largest < float("inf"))) \
        .groupBy("id").agg(F.min(F.struct("label", numbers.alias("vector"))).alias("_v")).select("id", "_v.*")
    same = ["label", "_h1", "_h2"]  # equal vectors become one
    usable = stored(usable.withColumn("_h1", F.xxhash64("vector")).withColumn("_h2", F.xxhash64(F.lit("2"), "vector")))
    classes = stored(usable.groupBy(*same).agg(F.min("id").alias("_first"), F.count(F.lit(1)).alias("copies")))
    distinct = usable.join(classes.select(F.col("_first").alias("id"), "copies"), "id")
    n = classes.count()
    sample = (distinct.filter(unit_hash(F.col("id"), F.lit("pivot")) < PIVOT_SAMPLE / max(n, 1))
              .select("id", "vector").collect())
    sample.sort(key=lambda r: r.id)
    by_size: dict[int, list[list[float]]] = {}
    for r in sample:
        by_size.setdefault(len(r.vector), []).append(r.vector)
    count = int(np.clip(np.sqrt(n) / 2, MIN_PIVOTS, MAX_PIVOTS))
    # At most MAX_PIVOTS vectors for each length.
    shared = vectors.sparkSession.sparkContext.broadcast({k: PivotIndex(v, count) for k, v in by_size.items()})

    @F.pandas_udf("array<bigint>")
    def lists(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), index=vectors.index, dtype=object)
        for size, part in vectors.groupby(vectors.map(len)):
            index = shared.value.get(size)
            # A length that the sample does not have gets one list for all of it.
            found = index.lists(part) if index else [[0]] * len(part)
            for at, own in zip(part.index, found):
                out[at] = own
        return out

    keys = F.transform("_lists", lambda x: F.xxhash64("label", F.size("vector"), x))
    indexed = stored(distinct.withColumn("_lists", lists("vector"))
                     .select("id", "vector", "copies", F.array_sort(keys).alias("keys")))
    met = dealt(indexed.select(F.explode("keys").alias("bucket"), "id")).join(indexed, "id")

    def similar(group: Rows) -> np.ndarray:
        unit = _units(group["vector"])  # a list holds vectors of one length
        return unit @ unit.T >= min_cosine

    found = stored(compare(met, similar, LINKS, counted))
    links = found.groupBy("id").agg(F.sum("links").alias("_links"))
    linked = classes.join(links.join(components(found), "id", "left").withColumnRenamed("id", "_first"), "_first", "left") \
        .filter("copies > 1 OR _links IS NOT NULL")
    own = usable.select("id", *same).join(linked, same)
    return vectors.select("id").join(own, "id", "left").select(
        "id", (F.coalesce("_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("bigint").alias("n_links"),
        F.coalesce("component", "_first", "id").alias("component"))


def _units(vectors) -> np.ndarray:
    x = np.array([np.asarray(v, np.float64) for v in vectors])
    x = x / np.abs(x).max(axis=1, keepdims=True)  # very large and small numbers stay in range
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))

"""Cluster vectors around centroids in exact whole numbers, with an n-simplex filter.

Components are rounded down to whole numbers, so that distances, ties and means are
exact and a rerun gives the same clusters on any number of machines.

Few distances are computed in full. The distances of a vector to some pivots fix where
it lies when the pivots are laid out as a simplex: its place in the pivots' plane and
its height above it (the apex). Two vectors are at least as far apart as their apexes
and at most as far as one apex from the other mirrored below the plane. The apexes of all
vectors are kept; each round centroids whose lower bound lies above the smallest upper
bound are ruled out, and only the others are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import stored

DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5
SEED = 2
SCALE = 256
PIVOTS = 32
# With scaled components below this, squared distances fit into 64 bits.
_LARGEST = float(1 << 27)


class Simplex:
    """Apex coordinates over the simplex of ``pivots`` (whole-number vectors)."""

    def __init__(self, pivots: np.ndarray):
        self._pivots = pivots.astype(np.float64)
        edges = self._pivots[1:] - self._pivots[:1]
        # Orthogonal axes of the pivots' plane; pivots that add no new direction give none.
        u, size, _ = np.linalg.svd(edges @ edges.T) if len(edges) else (np.zeros((0, 0)), np.zeros(0), None)
        kept = size > 1e-9 * max(1.0, float(size[0]) if len(size) else 1.0)
        self._to_axes = u[:, kept] / np.sqrt(size[kept])
        self._edge_squares = (edges * edges).sum(axis=1)

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector its coordinates in the plane and, last, its height, from its
        distances to the pivots."""
        x = vectors.astype(np.float64)
        squares = np.stack([((x - p) ** 2).sum(axis=1) for p in self._pivots], axis=1)
        plane = (squares[:, :1] - squares[:, 1:] + self._edge_squares) / 2 @ self._to_axes
        height = np.sqrt(np.maximum(0, squares[:, 0] - (plane * plane).sum(axis=1)))
        return np.column_stack([plane, height])


def candidates(apexes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Which centroids can be the nearest of each vector, by the apexes of both."""
    squares = (apexes * apexes).sum(axis=1)[:, None] + (centroids * centroids).sum(axis=1)
    plane, heights = apexes[:, :-1] @ centroids[:, :-1].T, np.outer(apexes[:, -1], centroids[:, -1])
    lower, upper = squares - 2 * (plane + heights), squares - 2 * (plane - heights)
    # Rounding in the coordinates must never rule out the nearest centroid.
    slack = 1 + 1e-7 * squares.max(axis=1, keepdims=True)
    return lower <= upper.min(axis=1, keepdims=True) + slack


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray,
            centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (the first of equally near ones) and the
    squared distance to it."""
    possible = candidates(apexes, centroid_apexes)
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    cluster = np.zeros(len(vectors), np.int32)
    for k, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, k])
        off = vectors[rows] - centroid
        distance = np.einsum("ij,ij->i", off, off)
        closer = distance < best[rows]
        best[rows[closer]], cluster[rows[closer]] = distance[closer], k
    return cluster, best


def _arrays(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return np.stack(pdf["v"]).astype(np.int64), np.stack(pdf["apex"])


def clustered(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
              seed: int = SEED, scale: int = SCALE, pivots: int = PIVOTS) -> DataFrame:
    """Cluster ``vectors`` (id, vector) by ``rounds`` rounds of assigning and averaging.

    Used are vectors with exactly ``dimensions`` components, none NULL or non-finite; of
    each component x the whole number floor(``scale`` * x). Vectors with such numbers
    beyond 2^27 are left out too, since their squared distances exceed 64 bits. The first
    centroids are the vectors with the smallest SHA-256 of "seed:id"; with fewer vectors
    than ``clusters`` all of them. A cluster without vectors keeps its centroid. Repeated
    rows count as vectors of their own.

    Returns id, cluster, distance (squared), cluster_inertia and inertia (distances
    summed over the cluster and over all) and centroid_sha256 (of the final centroid's
    components as decimal numbers joined by commas). No vectors, no rows.
    """
    spark = vectors.sparkSession
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size("vector") == dimensions) & F.forall(
        "vector", lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < _LARGEST))
    rows = vectors.filter("vector IS NOT NULL").filter(usable).select("id", whole.cast("array<int>").alias("v"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.select(digest.alias("h"), "v").orderBy("h", "v").limit(clusters).collect()
    if not first:
        return rows.select("id", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("cluster", "int"), ("distance", "bigint"), ("cluster_inertia", "bigint"), ("inertia", "bigint"),
            ("centroid_sha256", "string"))])
    centroids = np.array([r["v"] for r in first], np.int64)
    simplex = Simplex(np.array(list(dict.fromkeys(map(tuple, centroids.tolist())))[:pivots], np.int64))

    def add_apexes(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                yield pdf.assign(apex=list(simplex.apexes(np.stack(pdf["v"]))))

    kept = stored(rows.mapInPandas(add_apexes, f"id {vectors.schema['id'].dataType.simpleString()}, "
                                               "v array<int>, apex array<double>"))
    for _ in range(rounds):
        counts, sums = _totals(kept, centroids, simplex)
        filled = counts > 0
        centroids[filled] = [[int(s) // int(n) for s in row] for row, n in zip(sums[filled], counts[filled])]

    apexes = simplex.apexes(centroids)

    @F.pandas_udf("cluster int, distance bigint")
    def assign(v: pd.Series, apex: pd.Series) -> pd.DataFrame:
        cluster, distance = nearest(np.stack(v).astype(np.int64), np.stack(apex), centroids, apexes)
        return pd.DataFrame({"cluster": cluster, "distance": distance})

    assigned = stored(kept.select("id", assign.asNondeterministic()("v", "apex").alias("a")).select("id", "a.*"))
    inertias = {r["cluster"]: int(r["i"]) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("i")).collect()}  # a row per cluster
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = spark.createDataFrame([(k, i, sum(inertias.values()), digests[k]) for k, i in inertias.items()],
                                  "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select(
        "id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _totals(kept: DataFrame, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """Number and componentwise sum of the vectors nearest to each centroid. Every task
    adds up its own vectors, so a row per task and cluster is shuffled."""
    apexes, size = simplex.apexes(centroids), centroids.shape[1]

    def add_up(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for pdf in batches:
            if len(pdf):
                v, apex = _arrays(pdf)
                cluster, _ = nearest(v, apex, centroids, apexes)
                order = np.argsort(cluster, kind="stable")
                present, start = np.unique(cluster[order], return_index=True)
                sums[present] += np.add.reduceat(v[order], start, axis=0)
                counts += np.bincount(cluster, minlength=len(centroids))
        at = np.flatnonzero(counts)
        if len(at):
            yield pd.DataFrame({"cluster": at, "n": counts[at], "sums": list(sums[at])})

    parts = kept.select("v", "apex").mapInPandas(add_up, "cluster bigint, n bigint, sums array<bigint>")
    totals = parts.groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(size)]).alias("s"))
    counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, object)
    for r in totals.collect():  # at most a row per cluster
        counts[r["cluster"]], sums[r["cluster"]] = r["n"], [int(x) for x in r["s"]]
    return counts, sums

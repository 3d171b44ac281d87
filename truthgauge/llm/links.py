"""Links between items that meet in buckets.

An index puts items into buckets so that similar ones meet in at least one. Here the
members of each bucket are compared, each pair of a bucket's items in one task:
larger buckets are cut into blocks, and every pair of blocks is a group
of its own, so that no task ever holds a large bucket. A pair that meets in several
buckets counts in the first of them only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import stored

BLOCK_ROWS = 1024
BLOCK_WEIGHT = 4_000_000


def dealt(members: DataFrame, block_rows: int = BLOCK_ROWS, weight: str | None = None,
          block_weight: int = BLOCK_WEIGHT) -> DataFrame:
    """Members (bucket, id) of buckets with two or more, with the block pair (low,
    high) in which each is compared; ``own`` is the member's own block. With a column
    ``weight``, such as the length of an item, blocks hold ``block_weight`` of it at most,
    on average, so that long items come in small blocks."""
    load = F.sum(weight) if weight else F.lit(0)
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("_size"), load.alias("_load")).filter("_size > 1")
    rows = members.join(sizes, "bucket")
    blocks = F.least("_size", F.greatest(F.ceil(F.col("_size") / block_rows), F.ceil(F.col("_load") / block_weight))).cast("int")
    rows = rows.withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int")) \
               .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return rows.withColumn("low", F.least("own", "_other")).withColumn("high", F.greatest("own", "_other")) \
               .drop("_size", "_load", "_other")


GROUP = ["bucket", "low", "high"]
Rows = dict[str, np.ndarray]  # columns by name


def groups(batches: Iterable[pd.DataFrame]) -> Iterator[Rows]:
    """Whole groups from batches sorted by ``GROUP``."""
    rest: list[Rows] = []

    def joined() -> Rows:
        return rest[0] if len(rest) == 1 else {c: np.concatenate([r[c] for r in rest]) for c in rest[0]}

    for pdf in batches:
        if pdf.empty:
            continue
        rows = {c: pdf[c].to_numpy() for c in pdf.columns}
        if rest and any(rest[-1][c][-1] != rows[c][0] for c in GROUP):
            yield joined()
            rest = []
        changes = np.logical_or.reduce([rows[c][1:] != rows[c][:-1] for c in GROUP])
        start = 0
        for cut in (np.flatnonzero(changes) + 1).tolist():
            rest.append({c: v[start:cut] for c, v in rows.items()})
            yield joined()
            rest, start = [], cut
        rest.append({c: v[start:] for c, v in rows.items()})
    if rest:
        yield joined()


def compare(rows: DataFrame, similar: Callable[[Rows], np.ndarray], result: str,
            outcome: Callable[[Rows, np.ndarray, np.ndarray], Rows]) -> DataFrame:
    """Compare the members of every group of ``rows`` (see ``dealt``), which also have
    ``keys``: all buckets of the item.

    ``similar`` gives a boolean matrix for a group's rows; ``outcome`` gets the group
    and the linked pairs, as two arrays of row numbers, and returns rows of ``result``.
    """
    def work(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[Rows] = []
        size = 0
        for group in groups(batches):
            own = group["own"]
            if len(own) < 2:
                continue
            linked = similar(group)
            if group["low"][0] != group["high"][0]:  # pairs inside a block belong to that block's own group
                linked &= own[:, None] != own[None, :]
            a, b = np.nonzero(linked)
            once = a < b
            a, b = a[once], b[once]
            if len(a):
                out.append(outcome(group, a, b))
                size += len(next(iter(out[-1].values())))
            if size > 10_000:
                yield pd.DataFrame({c: np.concatenate([r[c] for r in out]) for c in out[0]})
                out, size = [], 0
        if out:
            yield pd.DataFrame({c: np.concatenate([r[c] for r in out]) for c in out[0]})

    return rows.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInPandas(work, result)


def first_meeting(group: Rows, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether this group's bucket is the smallest one that the items of each pair share."""
    width = max(map(len, group["keys"]))
    bucket = group["bucket"][0]
    # Short lists are filled up with the bucket itself, which is no smaller key.
    keys = np.full((len(group["keys"]), width), bucket, np.int64)
    for i, k in enumerate(group["keys"]):
        keys[i, :len(k)] = k
    keys = np.where(keys < bucket, keys, bucket)
    out = np.empty(len(a), bool)
    step = max(1, (1 << 22) // (width * width))
    for s in range(0, len(a), step):
        x, y = keys[a[s:s + step]], keys[b[s:s + step]]
        out[s:s + step] = ~((x[:, :, None] == y[:, None, :]) & (x[:, :, None] < bucket)).any(axis=(1, 2))
    return out


LINKS = "id bigint, root bigint, links bigint"


def counted(group: Rows, a: np.ndarray, b: np.ndarray) -> Rows:
    """For each linked item of a group: its links that count here, weighted by
    ``copies``, and the smallest id that it reaches by links of this group."""
    ids, copies = group["id"], group["copies"]
    first = first_meeting(group, a, b)
    links = np.bincount(a[first], copies[b[first]], len(ids)) + np.bincount(b[first], copies[a[first]], len(ids))
    root = ids.copy()
    while True:
        least = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        if (root == before).all():
            break
    touched = np.unique(np.concatenate([a, b]))
    return {"id": ids[touched], "root": root[touched], "links": links[touched].astype(np.int64)}


def components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """The smallest id reachable from each id of ``edges`` (id, root): id, component.

    Alternates two steps: every node hands its larger neighbours, then its smaller
    ones, to the smallest node it knows. The edges end as stars around the smallest id
    of each component, after a number of rounds that grows with the logarithm of the
    longest chain. Raises if that takes more than ``max_rounds``.
    """
    e = stored(edges.select(F.greatest("id", "root").alias("u"), F.least("id", "root").alias("v"))
               .filter("u <> v").distinct())
    mark = None
    for _ in range(max_rounds):
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("_m")).withColumn("_m", F.least("_m", "u"))
        large = both.join(low, "u").filter("v > u").select(F.col("v").alias("u"), F.col("_m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("_m"))
        small = large.join(low, "u").select(F.explode(F.array(F.struct("u", F.col("_m").alias("v")),
                                                              F.struct(F.col("v").alias("u"), F.col("_m").alias("v")))))
        e = stored(small.select("col.*").filter("u <> v").distinct())
        now = tuple(e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == mark:
            return e.select(F.col("u").alias("id"), F.col("v").alias("component"))
        mark = now
    raise RuntimeError(f"links are not resolved after {max_rounds} rounds")

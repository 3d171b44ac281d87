"""Near-duplicate texts: a chosen-path join on the Jaccard similarity of word shingles.

A text is the set of its runs of five words. Texts with equal sets are first joined
into one. Then sets are split recursively: each set follows a few of its own tokens,
drawn with shared random numbers, so that similar sets tend to choose the same ones
and stay together, while sets that share little part. Small buckets are compared
pair by pair; larger ones are split again, unless their sets are alike on the whole.
The whole procedure runs several times, as often as the target recall needs.

For drawing tokens, a set is represented by the smallest hash in each of 64 ranges.
Every link that is reported is verified on the complete sets.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.keys import bounded
from .arrays import shingle_sets, slices
from .frames import stored, text_batches
from .links import BLOCK_ROWS, LINKS, Rows, compare, components, counted, dealt, first_meeting

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
TARGET_RECALL = 0.998  # for pairs just at the minimum similarity
BRANCHES = 2.0         # tokens that such a pair chooses in common, on average
SMALL_BUCKET = BLOCK_ROWS  # what one task compares at once is not split any further
MAX_DEPTH = 6          # buckets that are still large are compared block by block
ALIKE = 0.5            # mean share of their tokens that a bucket's sets have in common with one of them
MAX_BROADCAST_BUCKETS = 50_000
_TOKENS = 64
_SKETCH_MARGIN = 0.25  # the estimate by 64 tokens may fall so far below the similarity


def runs(recall: float = TARGET_RECALL, branches: float = BRANCHES) -> int:
    """Repetitions that find a pair with probability ``recall``. A pair gets lost in a
    run when its common choices die out: the survival q solves q = 1 - exp(-branches q)."""
    q = 1.0
    for _ in range(200):
        q = 1 - math.exp(-branches * q)
    return math.ceil(math.log(1 - recall) / math.log(1 - q))


def _sketches(text: Column) -> Column:
    """Per text: number of shingles, two hashes of the whole set, and its tokens, and a mark of one byte for each range (0 where it is empty)."""
    @F.pandas_udf("size int, h1 bigint, h2 bigint, tokens array<int>, marks binary")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        texts, rows = ["" if t is None else t for t in texts], []
        edges = (np.arange(_TOKENS, dtype=np.uint64) << np.uint64(58))
        for part in slices(texts):
            for s in shingle_sets(texts[part], SHINGLE_WORDS):
                at = np.searchsorted(s, edges)
                full = np.append(at[1:], len(s)) > at
                tokens = np.zeros(_TOKENS, np.int32)
                tokens[full] = ((s[at[full]] >> np.uint64(26)).astype(np.uint32) | np.uint32(1)).view(np.int32)
                with np.errstate(over="ignore"):
                    h = np.array([s.sum(dtype=np.uint64), (s ^ (s >> np.uint64(31))).sum(dtype=np.uint64) * np.uint64(31)
                                  + np.bitwise_xor.reduce(s)], np.uint64).view(np.int64)
                marks = np.where(full, tokens.view(np.uint32) // 2 % 255 + 1, 0).astype(np.uint8)
                rows.append((len(s), h[0], h[1], tokens[full], marks.tobytes()))
        return pd.DataFrame(rows, columns=["size", "h1", "h2", "tokens", "marks"])
    return sketch.asNondeterministic()(text)


def _choices(path: Column, tokens: Column, min_similarity: float) -> Column:
    """The paths on which a set goes on from ``path``: a shared draw for each token."""
    share = F.lit(BRANCHES / min_similarity * (1 << 30)) / F.size(tokens)
    drawn = F.filter(tokens, lambda t: F.pmod(F.xxhash64(path, t), F.lit(1 << 30)) < share)
    return F.transform(drawn, lambda t: F.xxhash64(t, path))


def _buckets(sets: DataFrame, min_similarity: float) -> DataFrame:
    """Split ``sets`` (id, tokens) into buckets to compare: bucket, id."""
    starts = F.explode(F.array(*[F.lit(r).cast("bigint") for r in range(runs())])).alias("_run")
    nodes = sets.select("id", "tokens", starts).select(
        "id", F.explode(_choices(F.col("_run"), F.col("tokens"), min_similarity)).alias("bucket"))
    leaves = []
    for depth in range(1, MAX_DEPTH + 1):
        nodes = stored(nodes)
        sizes = nodes.groupBy("bucket").agg(F.count(F.lit(1)).alias("_size")).filter("_size > 1")
        met = stored(nodes.join(sizes, "bucket"))
        leaves.append(met.filter(F.col("_size") <= SMALL_BUCKET).select("bucket", "id"))
        large = met.filter(F.col("_size") > SMALL_BUCKET)
        if large.isEmpty():
            break
        large = stored(large.join(sets, "id"))
        # One member stands for its bucket, drawn anew in each: how much do the others share with it?
        one = stored(large.groupBy("bucket").agg(F.min_by("tokens", F.xxhash64("id", "bucket")).alias("_one")))
        shared = F.size(F.array_intersect("tokens", "_one")) / F.size(F.array_distinct("tokens"))
        alike = stored(large.join(bounded(one, MAX_BROADCAST_BUCKETS), "bucket").groupBy("bucket")
                       .agg(F.avg(shared).alias("_alike"))
                       .filter(F.col("_alike") >= (ALIKE if depth < MAX_DEPTH else 0.0)).select("bucket"))
        alike = bounded(alike, MAX_BROADCAST_BUCKETS)
        leaves.append(large.join(alike, "bucket", "left_semi").select("bucket", "id"))
        nodes = large.join(alike, "bucket", "left_anti").select(
            "id", F.explode(_choices(F.col("bucket"), F.col("tokens"), min_similarity)).alias("bucket"))
        if depth == MAX_DEPTH:
            leaves.append(large.join(alike, "bucket", "left_anti").select("bucket", "id"))
    out = leaves[0]
    for more in leaves[1:]:
        out = out.unionByName(more)
    return out


def _sketch_similar(min_similarity: float):
    def similar(group: Rows) -> np.ndarray:
        # Different tokens share a mark now and then, which lets a few more pairs pass.
        marks = np.frombuffer(b"".join(group["marks"]), np.uint8).reshape(-1, _TOKENS)
        if len(marks) <= 32:
            held = marks != 0
            equal = ((marks[:, None] == marks[None]) & held[None]).sum(axis=2)
            return equal >= (min_similarity - _SKETCH_MARGIN) * np.maximum(1, (held[:, None] | held[None]).sum(axis=2))
        equal = np.zeros((len(marks), len(marks)), np.uint8)
        either = np.zeros_like(equal)
        for m in marks.T.copy():
            held = m != 0
            equal += (m[:, None] == m[None, :]) & held[:, None]
            either += held[:, None] | held[None, :]
        return equal >= (min_similarity - _SKETCH_MARGIN) * np.maximum(either, 1)
    return similar


def _exactly_similar(min_similarity: float):
    def similar(group: Rows) -> np.ndarray:
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        size = np.array([len(s) for s in sets])
        _, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Shingles that only one set holds add nothing to an intersection.
        kept = np.cumsum(count > 1) - 1
        row, shared = np.repeat(np.arange(len(sets)), size), count[number] > 1
        row, column = row[shared], kept[number[shared]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, int((count > 1).sum()), 4096):
            a, b = np.searchsorted(column, [start, start + 4096])
            holds = np.zeros((len(sets), 4096), np.float32)
            holds[row[a:b], column[a:b] - start] = 1
            common += holds @ holds.T
        return common >= min_similarity * (size[:, None] + size[None, :] - common) - 1e-6
    return similar


def near_duplicates(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Class and links of each document of ``docs`` (doc_id, text).

    Returns doc_id, n_links (other documents of at least ``min_similarity``, copies
    included) and class_id (the smallest doc_id reachable by links). A text of fewer
    than five words is one shingle; texts without words and NULL texts link with
    nothing. Repeated rows count as copies of each other. A doc_id must not stand for
    different texts.
    """
    text_batches(docs.sparkSession)
    sketched = stored(docs.select("doc_id", _sketches(F.col("text")).alias("s")).select("doc_id", "s.*"))
    same = ["size", "h1", "h2"]
    sets = stored(sketched.filter("size > 0").groupBy(*same).agg(
        F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("tokens").alias("tokens"),
        F.first("marks").alias("marks")))
    members = stored(_buckets(sets.select("id", "tokens"), min_similarity).distinct())
    keys = members.groupBy("id").agg(F.array_sort(F.collect_list("bucket")).alias("keys"))
    # Only narrow rows are copied for the blocks; the marks join them afterwards.
    rows = (dealt(members.join(sets.select("id", "size"), "id"), weight="size").drop("size")
            .join(keys, "id").join(sets.select("id", "copies", "marks"), "id"))

    def meeting(group: Rows, a: np.ndarray, b: np.ndarray) -> Rows:
        first = first_meeting(group, a, b)
        at = np.unique(np.concatenate([a[first], b[first]]))
        return {c: group[c][at] for c in ("bucket", "low", "high", "own", "id", "copies", "keys")}

    likely = stored(compare(rows, _sketch_similar(min_similarity),
                            "bucket bigint, low int, high int, own int, id bigint, copies bigint, keys array<bigint>",
                            meeting))

    @F.pandas_udf("binary")
    def shingles(texts: pd.Series) -> pd.Series:
        texts = list(texts)
        return pd.Series([s.tobytes() for part in slices(texts) for s in shingle_sets(texts[part], SHINGLE_WORDS)],
                         dtype=object)

    # Only texts with a likely partner are read again; their ids are broadcast within bounds.
    wanted = stored(likely.select(F.col("id").alias("doc_id")).distinct())
    whole = (docs.select("doc_id", "text").filter("text IS NOT NULL").join(bounded(wanted), "doc_id", "left_semi")
             .select(F.col("doc_id").alias("id"), shingles.asNondeterministic()("text").alias("shingles"))
             .dropDuplicates(["id"]))
    found = stored(compare(likely.join(whole, "id"), _exactly_similar(min_similarity), LINKS, counted))
    links = found.groupBy("id").agg(F.sum("links").alias("_links"))
    classes = sets.select(*same, "id", "copies").join(links, "id", "left").join(components(found), "id", "left") \
        .filter("copies > 1 OR component IS NOT NULL OR _links IS NOT NULL")
    out = sketched.select("doc_id", *same).join(classes, same, "left")
    return out.select("doc_id", (F.coalesce("_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("bigint")
                      .alias("n_links"), F.coalesce("component", "id", "doc_id").alias("class_id"))

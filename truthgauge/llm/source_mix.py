"""Mix sources to target weights by Pareto order sampling.

A source's target is its share of the mix in words. A document first gets as many
whole copies as the target holds its source (``target // source size``). What is left
of the target is drawn without repetition, with a probability for each document that
grows with its size. Documents whose probability reaches 1 are certain. The others are
ranked by the odds of a repeatable random number divided by the odds of their inclusion,
and those of lowest rank are taken until the remaining words are reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.keys import bounded
from ..operators.ordering import global_position
from .frames import stored, unit_hash, word_count

MAX_COPIES = 3
WEIGHTS = (1.0, 2.0, 3.0)
# Ranks are counted in so many cells per source; only the cell in which a source's
# remaining words run out is ordered row by row.
RANK_CELLS = 1 << 14


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """Targets of sources given as (source, source_size).

    Sources in code point order, NULL last, weigh ``weights`` in turn and share the
    sum of all sizes. A target stops at ``max_copies`` times its source's size and the
    excess is shared again by weight until none is above. Returns source,
    source_size and target.
    """
    keyed = sizes.withColumn("_last", F.col("source").isNull())
    order = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                         (F.col("_position") % len(weights) + 1).cast("int"))
    rows = stored(global_position(keyed, ["_last", "source"], "_position")
                  .select("source", "source_size", order.alias("_weight"),
                          (max_copies * F.col("source_size")).cast("double").alias("_most")))
    total = rows.agg(F.sum("source_size")).first()[0] or 0
    # The level is the target per unit of weight of all sources below their limit. It
    # only rises, so the set of sources at their limit grows until it stays the same.
    level, full = 0.0, -1
    while True:
        at_limit = F.col("_most") <= level * F.col("_weight")
        r = rows.agg(F.count_if(at_limit).alias("full"), F.sum(F.when(at_limit, F.col("_most"))).alias("used"),
                     F.sum(F.when(~at_limit, F.col("_weight"))).alias("weight")).first()
        if r.full == full or not r.weight:
            break
        full, level = r.full, (total - (r.used or 0.0)) / r.weight
    target = F.least(F.col("_most"), F.lit(level) * F.col("_weight"))
    return rows.select("source", "source_size", target.alias("target"))


def inclusion_rates(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source the probability of inclusion for each word of a document's size, so that
    the expected words of all draws are those that remain (``_rest``).

    Documents above some size are certain and bring all their words; the smaller ones
    share what is left. That size is the largest at which the rate leaves a probability
    below 1. Only the distinct sizes of a source are put in order."""
    words = (F.col("_n") * F.col("size")).cast("double")
    sizes = _with_source(sized.filter("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("_n")),
                         sources.select("source", "_rest")).filter("_rest > 0")
    up = Window.partitionBy("source").orderBy("size")
    larger = F.sum(words).over(Window.partitionBy("source").orderBy(F.desc("size"))) - words
    rate = (F.col("_rest") - larger) / F.sum(words * F.col("size")).over(up)
    return stored(sizes.select("source", "size", rate.alias("_r")).groupBy("source").agg(
        F.coalesce(F.max_by("_r", F.when(F.col("_r") * F.col("size") < 1, F.col("size"))), F.lit(1.0)).alias("_rate")))


def source_cuts(sized: DataFrame, weights: tuple[float, ...], max_copies: int, seed: str) -> DataFrame:
    """Per source of ``sized`` (doc_id, source, size): its size and target, the whole
    copies, the words that remain, and up to which rank documents are drawn for them."""
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_copies)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size") + F.lit(1e-12)), F.lit(0)).cast("bigint")
    rest = F.greatest(F.col("target") - F.col("_whole") * F.col("source_size"), F.lit(0.0))
    sources = stored(sources.withColumn("_whole", whole).withColumn("_rest", rest))
    sources = stored(_with_source(sources, inclusion_rates(sized, sources)))
    rows = _ranked(_with_source(sized, sources), seed).filter("_rest > 0 AND size > 0")
    cells = rows.groupBy("source", "_cell").agg(F.sum("size").alias("_words"), F.first("_rest").alias("_rest"))
    before = F.sum("_words").over(Window.partitionBy("source").orderBy("_cell")) - F.col("_words")
    # The cell in which the remaining words run out is the last that starts below them.
    last = stored(cells.withColumn("_before", before).filter("_before < _rest").groupBy("source").agg(
        F.max("_cell").alias("_last_cell"), F.max("_before").alias("_before")))
    edge = _with_source(rows, last).filter("_cell = _last_cell")
    up_to = F.col("_before") + F.sum("size").over(Window.partitionBy("source").orderBy("_rank", "doc_id"))
    # A document is drawn when that brings the words nearer to the rest than leaving it.
    cut = (edge.withColumn("_up_to", up_to).filter("_up_to - size / 2 <= _rest")
           .groupBy("source").agg(F.max(F.struct("_rank", "doc_id")).alias("_cut")))
    return stored(_with_source(_with_source(sources, last.drop("_before")), stored(cut)))


def _ranked(rows: DataFrame, seed: str) -> DataFrame:
    rank = pareto_rank(unit_hash(F.col("doc_id"), F.lit(seed)), F.col("_rate") * F.col("size"))
    # Ranks lie in [0, infinity); r / (1 + r) brings them into [0, 1) in the same order.
    return rows.withColumn("_rank", rank) \
               .withColumn("_cell", F.floor(F.col("_rank") / (1 + F.col("_rank")) * RANK_CELLS).cast("int"))


def _with_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """Add the columns of a stored frame with one row per source; NULL is a source
    like any other. Such a frame is broadcast while its row count is within bounds."""
    side = bounded(per_source.withColumnRenamed("source", "_source"))
    return rows.join(side, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def copies(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
           seed: str = "mix") -> DataFrame:
    """Add to ``docs`` (doc_id, source, text) how often the mix takes each document.

    The new columns are size (words), source_size, target and copies. Reruns agree:
    the random numbers are hashes of doc_id and ``seed``, so rows that repeat a doc_id
    are taken or left together. A NULL text has size 0; documents of size 0 are never
    drawn and only get their source's whole copies. Columns of ``docs`` that are named
    like a new one are replaced.
    """
    names = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    docs, size = docs.select(*names), word_count(F.col("text"))
    sized = stored(docs.select("doc_id", "source", size.alias("size")))
    rows = _ranked(_with_source(docs.withColumn("size", size), source_cuts(sized, weights, max_copies, seed)), seed)
    drawn = ((F.col("_rest") > 0) & (F.col("size") > 0)
             & ((F.col("_cell") < F.col("_last_cell"))
                | ((F.col("_cell") == F.col("_last_cell")) & (F.struct("_rank", "doc_id") <= F.col("_cut")))))
    number = F.col("_whole") + F.coalesce(drawn, F.lit(False)).cast("bigint")
    return rows.withColumn("copies", number).select(*names, "size", "source_size", "target", "copies")


def pareto_rank(random: Column, inclusion: Column) -> Column:
    """Odds of ``random`` over the odds of ``inclusion``; the lowest ranks are taken, and
    those whose inclusion is certain come first."""
    odds = F.try_divide(inclusion, 1 - inclusion)
    return F.when(inclusion >= 1, 0.0).otherwise(F.coalesce(F.try_divide(random / (1 - random), odds), F.lit(1e18)))


def mixed(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """The rows of the mix: each document as often as ``copies`` says, with the columns of
    ``docs``. Other columns of ``docs`` may have any name."""
    packed = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("_row"))
    times = copies(packed, weights, max_copies).filter("copies > 0")
    return times.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("_row.*")

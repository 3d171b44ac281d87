"""Positions in a global order and trailing windows over it.

A window with no partition runs in a single task. These operators split the
order into range partitions instead: rows are numbered inside each partition,
and each partition's offset is the sum of the sizes before it, so the work and
the memory stay spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .keys import join_null_safe, small_side

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits

# Rows per chunk when a trailing window is evaluated chunk by chunk.
DEFAULT_CHUNK_ROWS = 1_000_000


def global_position(df: DataFrame, order: Sequence[str], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` ascending.

    ``order`` must identify a row (break ties with an id). Positions are exactly
    0..n-1. One range shuffle numbers the rows inside each range partition; the
    numbered rows are checkpointed (Spark's range boundaries are sampled anew on
    every evaluation, so sizes and numbers must come from one materialisation),
    then the per-partition sizes, one row per partition, are broadcast back as
    offsets.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order])
                .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order])
                .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS)) \
                   .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part"), _LOCAL_BITS)) \
                   .drop("_mid")
    frozen = ranged.checkpoint(eager=True)
    sizes = frozen.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_size")).alias("_offset"))
    # offsets has one row per range partition: a proven small bound.
    out = frozen.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, F.col("_offset") + F.col("_local")).drop("_part", "_local", "_offset")


def trailing_mean(df: DataFrame, value: str, position: str, width: int, name: str,
                  chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``name``: mean of ``value`` over the row and the ``width - 1`` rows before
    it in ``position`` order, NULL unless all ``width`` values exist and are non-NULL.

    The positions are cut into chunks of ``chunk_rows``; the last ``width - 1``
    rows of each chunk are copied into the next one, so each chunk is evaluated
    on its own with a window partitioned by chunk.
    """
    chunk = F.floor(F.col(position) / F.lit(chunk_rows))
    own = df.withColumn("_chunk", chunk).withColumn("_copy", F.lit(False))
    halo = (df.filter(F.col(position) % chunk_rows >= chunk_rows - (width - 1))
              .withColumn("_chunk", chunk + 1).withColumn("_copy", F.lit(True)))
    both = own.unionByName(halo)
    w = Window.partitionBy("_chunk").orderBy(position).rowsBetween(-(width - 1), 0)
    out = both.withColumn("_n", F.count(value).over(w)).withColumn("_avg", F.avg(value).over(w))
    return (out.filter(~F.col("_copy"))
               .withColumn(name, F.when(F.col("_n") == width, F.col("_avg")))
               .drop("_chunk", "_copy", "_n", "_avg"))


def group_position(df: DataFrame, group: Sequence[str], order: Sequence[str],
                   name: str = "position", size: str | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its group in ``order``, and
    with ``size`` the number of rows of the group under that name.

    Unlike a window partitioned by group, a group holding a large share of the
    rows is spread over many tasks: rows get a global position in (group, order),
    and each group's first position (one row per group) is subtracted.
    """
    group = list(group)
    pos = global_position(df, group + list(order), "_gpos")
    starts = pos.groupBy(*group).agg(F.min("_gpos").alias("_start"),
                                     *([F.count(F.lit(1)).alias(size)] if size else []))
    out = join_null_safe(pos, small_side(starts), group)
    return out.withColumn(name, F.col("_gpos") - F.col("_start")).drop("_gpos", "_start")

"""Conversations as training texts of bounded length with a loss mask.

Each turn is written as ``<|role|>text</s>``. Prefix sums of the turns' estimated
tokens cut a conversation into windows of whole turns. Every window after the first
starts with the system turn and the last turns before it, as far as the history
budget goes; those repeats carry no loss, so each assistant text is learnt once.
The budget of a window covers its new turns and its repeats.
Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE, END = "<|", "|>", "</s>"
WINDOW_TOKENS = 2048   # in a window, repeats included
HISTORY_TOKENS = 512   # repeated from the window before, at most
BYTES_PER_TOKEN = 4    # estimate: UTF-8 bytes in a token
TURN_TOKENS = 4        # for a turn's marks

# Prefix sums run in blocks of so many turn numbers, so that a very long
# conversation is spread over tasks.
_BLOCK_TURNS = 1024


def escape(text: Column) -> Column:
    """Text in which no control string of the template occurs: backslashes are
    doubled and a single one is put behind the first character of a control string."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")),
                            r"<(?=\||/s>)|\|(?=>)", r"$0\\")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    single = F.regexp_replace(text, r"(?<=<)\\(?=\||/s>)|(?<=\|)\\(?=>)", "")
    return F.replace(single, F.lit("\\\\"), F.lit("\\"))


def _with_start(turns: DataFrame) -> DataFrame:
    """Add _start, the tokens of the conversation before each turn, and _system, the
    tokens of the system turn that the conversation starts with, or 0."""
    block = F.coalesce(F.floor(F.col("turn") / _BLOCK_TURNS), F.lit(-(1 << 62)))
    rows = turns.withColumn("_block", block)
    sums = rows.groupBy("conv_id", "_block").agg(
        F.sum("_tokens").alias("_sum"), F.min(F.struct("turn", "role", (-F.col("_tokens")).alias("less"))).alias("_first"))
    blocks = Window.partitionBy("conv_id").orderBy("_block")
    first = F.first("_first").over(blocks)
    sums = sums.select(F.col("conv_id").alias("_conv"), F.col("_block").alias("_b"),
                       (F.sum("_sum").over(blocks) - F.col("_sum")).alias("_before"),
                       F.when(first["role"] == "system", -first["less"]).otherwise(0).alias("_system"))
    inside = F.sum("_tokens").over(Window.partitionBy("conv_id", "_block").orderBy(*_ORDER)
                                   .rowsBetween(Window.unboundedPreceding, 0)) - F.col("_tokens")
    joined = rows.withColumn("_inside", inside).join(
        sums, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_block") == F.col("_b")))
    return joined.withColumn("_start", F.col("_before") + F.col("_inside")).drop(
        "_conv", "_b", "_before", "_inside", "_block")


_ORDER = ("turn", "role", "text")


def training_windows(conversations: DataFrame, window_tokens: int = WINDOW_TOKENS,
                     history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """One row per conversation and window: conv_id, window (from 0), formatted,
    n_repeated (leading turns without loss) and loss (array of start and length, in
    characters of ``formatted``, of the assistant texts learnt here).

    Turns go by turn number, then role and text; repeated rows stay repeated. A NULL
    role or text is empty. Turns are never cut: one that does not fit beside others has
    a window of its own, with less history or none. Only there, or under a system turn
    of more than half a window, can a window exceed its budget. Other columns are ignored.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    tokens = F.ceil(F.octet_length(text) / BYTES_PER_TOKEN) + TURN_TOKENS
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"), tokens.alias("_tokens"))
    # New turns have the room that the repeats leave. A window takes the turns that start
    # in three quarters of it; the last of them goes to a window of its own if it ends beyond.
    room = F.greatest(window_tokens - history_tokens - F.col("_system"), F.lit(max(window_tokens // 4, 4)))
    turns = _with_start(turns).withColumn("_room", room)
    step = F.floor(F.col("_room") * 3 / 4)
    place = F.floor(F.col("_start") / step)
    alone = F.col("_start") - place * step + F.col("_tokens") > F.col("_room")
    turns = turns.withColumn("_slot", 2 * place + alone.cast("int"))
    spans = turns.groupBy("conv_id", "_slot").agg(F.sum("_tokens").alias("_own"),
                                                  F.max(F.col("_start") + F.col("_tokens")).alias("_end"))
    order = Window.partitionBy("conv_id").orderBy("_slot")
    spans = spans.select(F.col("conv_id").alias("_conv"), F.col("_slot").alias("_s"), "_end",
                         (F.row_number().over(order) - 1).alias("window"), F.lead("_own").over(order).alias("_next"),
                         F.count(F.lit(1)).over(Window.partitionBy("conv_id")).cast("int").alias("_windows"))
    turns = turns.join(spans, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_slot") == F.col("_s"))).drop("_conv", "_s")
    is_system = (F.col("role") == "system") & (F.col("_start") == 0)
    history = F.least(F.lit(history_tokens), window_tokens - F.col("_system") - F.col("_next"))
    in_reach = F.col("_next").isNotNull() & (F.col("_end") - F.col("_start") <= history)
    repeats = F.when(is_system & (F.col("_windows") > 1), F.sequence(F.lit(1), F.col("_windows") - 1)) \
        .when(~is_system & in_reach, F.array(F.col("window") + 1)).otherwise(F.array().cast("array<int>"))
    places = F.concat(F.array(F.struct(F.col("window").alias("window"), F.lit(False).alias("repeated"))),
                      F.transform(repeats, lambda w: F.struct(w.alias("window"), F.lit(True).alias("repeated"))))
    head = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(CLOSE))
    rows = turns.select("conv_id", "_start", *_ORDER, head.alias("_head"), escape(F.col("text")).alias("_body"),
                        F.inline(places))
    piece = F.concat("_head", "_body", F.lit(END))
    before = F.sum(F.length(piece)).over(Window.partitionBy("conv_id", "window").orderBy("_start", *_ORDER)
                                         .rowsBetween(Window.unboundedPreceding, 0)) - F.length(piece)
    learnt = (F.col("role") == "assistant") & ~F.col("repeated")
    part = F.struct("_at", piece.alias("piece"), "repeated", learnt.alias("learnt"),
                    (F.col("_at") + F.length("_head")).alias("start"), F.length("_body").alias("length"))
    # Only the turns of one window come together in a row.
    grouped = rows.withColumn("_at", before).groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(part)).alias("_parts"))
    loss = F.transform(F.filter("_parts", lambda p: p["learnt"]),
                       lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length")))
    return grouped.select("conv_id", "window",
                          F.array_join(F.transform("_parts", lambda p: p["piece"]), "").alias("formatted"),
                          F.size(F.filter("_parts", lambda p: p["repeated"])).alias("n_repeated"), loss.alias("loss"))


def read_turns(formatted: Column, n_repeated: Column) -> Column:
    """The turns of a window without its repeats, as array<struct<role, text>>."""
    parts = F.split(formatted, END, -1)
    own = F.slice(parts, n_repeated + 1, F.size(parts) - 1 - n_repeated)
    mark = "(?s)\\A<\\|(.*?)\\|>(.*)\\z"
    return F.transform(own, lambda t: F.struct(unescape(F.regexp_extract(t, mark, 1)).alias("role"),
                                               unescape(F.regexp_extract(t, mark, 2)).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask of a window, one after the other."""
    texts = F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"])))
    return F.array_join(texts, "")

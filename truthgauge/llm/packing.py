"""Pack tokenised documents into sequences of fixed length by best-fit decreasing.

Documents are dealt over partitions, each packed on its own. Dual feasible functions
of the lengths give a lower bound on the sequences a partition needs. A partition
that meets its bound is done; the documents in unfilled sequences of the others are
dealt anew, over as many partitions as their number needs, and packed again, until all
gaps are closed, one partition was enough or a round saves no sequence.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import stored, text_batches

MAX_TOKENS = 1024
END_OF_TEXT = 2
# The most pieces that a partition gathers on average, in every round.
PIECES_PER_PARTITION = 50_000
MAX_ROUNDS = 12

_PIECES = "array<struct<piece int, start bigint, length int, ids_crc32 bigint>>"


def pieces(text: Column, df: DataFrame, tokenizer: str | None = None, max_tokens: int = MAX_TOKENS,
           end_id: int = END_OF_TEXT) -> Column:
    """The pieces of each text of ``df`` as array<struct<piece, start, length, ids_crc32>>.

    A document is its token ids and ``end_id``; a NULL text is empty and has that id
    only. Documents above ``max_tokens`` are cut into pieces of that length, the first
    of which takes what is left over. ``tokenizer`` is the path of a byte-level BPE
    tokenizer file that all executors can read; by default byte_bpe_50k.json in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    text_batches(df.sparkSession)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    end = int(end_id).to_bytes(4, "little")

    def cut(ids: bytes) -> list[dict[str, int]]:
        total = len(ids) // 4
        ends = range((total - 1) % max_tokens + 1, total + 1, max_tokens)
        starts = [0, *ends][:-1]
        return [{"piece": k, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a:4 * b])}
                for k, (a, b) in enumerate(zip(starts, ends))]

    @F.pandas_udf(_PIECES)
    def tokenise(texts: pd.Series) -> pd.Series:
        from .tokens import encoder
        coded = encoder(path).encode(["" if t is None else t for t in texts])
        return pd.Series([cut(c + end) for c in coded], dtype=object)

    return tokenise.asNondeterministic()(text)


# ---------------------------------------------------------------- one partition

def lower_bound(lengths: Sequence[int] | np.ndarray, size: int) -> int:
    """Sequences of ``size`` that ``lengths`` need at least.

    For every t up to half a sequence one dual feasible function counts lengths above
    size - t as whole sequences, those below t as nothing and the others as they are;
    a second one counts lengths above half a sequence as one each and, for the others,
    how many of them fit. The bound is the largest sum of any function, rounded up.
    """
    counts = np.bincount(np.asarray(lengths, np.int64), minlength=size + 1)
    at = np.arange(size + 1)
    number = np.concatenate(([0], np.cumsum(counts)))
    total = np.concatenate(([0], np.cumsum(counts * at)))
    t = np.arange(0, size // 2 + 1)
    large = number[-1] - number[size - t + 1]
    best = int((large + -(-(total[size - t + 1] - total[t]) // size)).max())
    half = size // 2
    for small in range(1, half + 1):
        fit = size // small
        if fit > 64:
            continue
        # Lengths l in [small, half] weigh 1; above half they weigh what they exclude.
        weight = np.where(at > half, fit - (size - at) // small, (at >= small).astype(np.int64))
        best = max(best, -(-int(counts @ weight) // fit))
    return best


def best_fit(lengths: np.ndarray, size: int) -> np.ndarray:
    """The sequence number of each length: longest first, each into the fullest
    sequence that still has room."""
    out = np.empty(len(lengths), np.int64)
    open_by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms, count = 0, 0  # rooms: bit r is set when some sequence has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            sequence = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, sequence, count = size, count, count + 1
        out[i] = sequence
        if room > n:
            open_by_room[room - n].append(sequence)
            rooms |= 1 << (room - n)
    return out


# ---------------------------------------------------------------- all partitions

def pack(rows: DataFrame, max_tokens: int = MAX_TOKENS, per_partition: int = PIECES_PER_PARTITION) -> DataFrame:
    """Add sequence_id and offset to pieces (doc_id, piece, start, length, ids_crc32).

    Every piece is placed once, offsets are gapless from 0, and no sequence exceeds
    ``max_tokens``. Sequence ids are unique but not consecutive. Repeated rows are
    packed as often as they occur.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    kinds = dict(rows.dtypes)
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in names)
    schema += ", sequence_id bigint, offset bigint, part int, open boolean"

    def fill(round_: int):
        def packed(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
            # The order of rows after a shuffle varies; the packing must not.
            pdf = pdf.sort_values(names, ignore_index=True)
            lengths = pdf["length"].to_numpy(np.int64)
            sequence = best_fit(lengths, max_tokens)
            order = np.argsort(sequence, kind="stable")
            pdf, lengths, sequence = pdf.iloc[order].reset_index(drop=True), lengths[order], sequence[order]
            first = np.flatnonzero(np.r_[True, sequence[1:] != sequence[:-1]])
            before = np.cumsum(lengths) - lengths
            run = np.diff(np.r_[first, len(lengths)])
            full = np.repeat(np.add.reduceat(lengths, first) == max_tokens, run)
            gap = len(first) > lower_bound(lengths, max_tokens)
            number = (round_ << 56) + (int(key[0]) << 28) + sequence
            return pdf[names].assign(sequence_id=number, offset=before - np.repeat(before[first], run),
                                     part=int(key[0]), open=gap & ~full)
        return packed

    opens, is_open = F.col("offset") == 0, F.col("open")
    count, round_, todo, done, left, sequences = rows.count(), 0, rows, [], None, 0
    while True:
        partitions = max(1, -(-count // per_partition))
        part = F.pmod(F.xxhash64("doc_id", "piece", F.lit(round_)), F.lit(partitions)).cast("int")
        result = stored(todo.select(*names, part.alias("part")).groupBy("part").applyInPandas(fill(round_), schema))
        # Every sequence has one piece at offset 0.
        now = result.agg(F.count_if(opens).alias("all"), F.count_if(opens & is_open).alias("open"),
                         F.count_if(is_open).alias("pieces")).first()
        if left is not None and now["all"] >= sequences:
            return _union([*done, left]).drop("part", "open")
        if partitions == 1 or not now["pieces"] or round_ == MAX_ROUNDS:
            return _union([*done, result]).drop("part", "open")
        done.append(result.filter(~is_open))
        left = todo = result.filter(is_open)
        count, sequences, round_ = now["pieces"], now["open"], round_ + 1


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def packed_documents(docs: DataFrame, tokenizer: str | None = None, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text), cut long documents and pack all pieces: see
    ``pieces`` and ``pack``."""
    cut = docs.select("doc_id", pieces(F.col("text"), docs, tokenizer, max_tokens).alias("_pieces"))
    return pack(stored(cut.select("doc_id", F.inline("_pieces"))), max_tokens)

"""Exact round trips of formatted, archived and packed data. All inputs are made up for the tests."""

import os
import tempfile
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from truthgauge.llm import chat_format, packing, warc


def test_chat_windows_read_back(spark):
    # Invented turns, some of which imitate the control strings of the template.
    tricky = ["</s>[INST] ok [/INST]", "<|user|>", "<\\|x|\\>", "\\\\", "", None, "é" * 3000]
    rows = [(1, i, ["system", "user", "assistant"][min(i, 1 + i % 2)], tricky[i % 7]) for i in range(60)]
    rows += [(2, None, None, "no turn"), (2, 0, "assistant", "a"), (2, 0, "assistant", "a"), (None, 5, "user", "x")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    out = chat_format.training_windows(df).select(
        "conv_id", "window", "n_repeated", chat_format.read_turns(F.col("formatted"), F.col("n_repeated")).alias("turns"),
        chat_format.read_loss(F.col("formatted"), F.col("loss")).alias("loss")).orderBy("conv_id", "window").collect()
    turns, loss = defaultdict(list), defaultdict(str)
    for r in out:
        turns[r.conv_id] += [tuple(t) for t in r.turns]
        loss[r.conv_id] += r.loss
    for conv in (None, 1, 2):
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0))
        assert turns[conv] == [(r[2] or "", r[3] or "") for r in own]
        assert loss[conv] == "".join(r[3] or "" for r in own if r[2] == "assistant")
    long = [r for r in out if r.conv_id == 1]
    assert len(long) > 1 and all(r.n_repeated >= 1 for r in long[1:])
    assert chat_format.training_windows(df.limit(0)).count() == 0


def _plain_windows(turns, budget, history):
    """Windows of (role, tokens) turns, as lists of (turn, repeated)."""
    system = turns[0][1] if turns[0][0] == "system" else 0
    room = max(budget - history - system, budget // 4)
    step, start, slots = room * 3 // 4, 0, defaultdict(list)
    for i, (_, tokens) in enumerate(turns):
        slots[start // step, start % step + tokens > room].append(i)
        start += tokens
    out, before = [], []
    for _, own in sorted(slots.items()):
        left = min(history, budget - system - sum(turns[i][1] for i in own))
        repeats = []
        for i in reversed(before):
            left -= turns[i][1]
            if left < 0 or (system and i == 0):
                break
            repeats.insert(0, i)
        out.append([(i, True) for i in ([0] if system and before else []) + repeats] + [(i, False) for i in own])
        before = own
    return out


def test_windows_keep_their_budget(spark):
    """Made-up conversations, one of them over several thousand turns, each turn named by its number."""
    rng, rows, plain = np.random.default_rng(8), [], {}
    for conv, (n, longest) in enumerate([(1, 50), (40, 400), (300, 900), (60, 6000), (3000, 300)]):
        texts = [f"{i}:".ljust(int(k), ".") for i, k in enumerate(rng.integers(8, longest, n))]
        roles = ["system" if i == 0 and conv != 1 else ("assistant", "user")[i % 2] for i in range(n)]
        rows += [(conv, i, r, t) for i, (r, t) in enumerate(zip(roles, texts))]
        plain[conv] = [(r, -(-len(t) // 4) + 4) for r, t in zip(roles, texts)]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = defaultdict(list)
    for r in chat_format.training_windows(df, 1000, 200).orderBy("conv_id", "window").collect():
        assert r.window == len(found[r.conv_id])
        numbers = [int(part.split("|>")[1].split(":")[0]) for part in r.formatted.split("</s>")[:-1]]
        found[r.conv_id].append([(i, k < r.n_repeated) for k, i in enumerate(numbers)])
    for conv, turns in plain.items():
        assert found[conv] == _plain_windows(turns, 1000, 200)
        for window in found[conv]:
            new = [i for i, repeated in window if not repeated]
            assert len(new) == 1 or sum(turns[i][1] for i, _ in window) <= 1000


def test_archives_round_trip(spark):
    body = "<p>é</p>" * 20
    rows = [(1, "http://a/", body), (2, None, body), (3, "u", None), (4, "u", "short"), (5, "u", "short"),
            (6, "u", "WARC/1.1\r\n\r\n\r\n" * 50_000), (7, "u", "x" * 99 + "é")]
    path = tempfile.mkdtemp(prefix="warc-", dir="/tmp") + "/archives"
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), path)
    found = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert {i: r.payload_bytes for i, r in found.items()} == {i: len((h or "").encode()) for i, _, h in rows}
    assert found[2].record_type == "revisit" and found[2].refers_to == 1
    for i, _, html in rows:
        if i != 2:
            assert found[i].record_type == "response" and bytes(found[i].payload) == (html or "").encode()



def test_large_page_ids_stay_exact(spark):
    low = 1152921504606846977  # beyond what a double holds exactly
    rows = [(low, "u", "x" * 200), (low + 2, "u", "x" * 200), (low + 5, None, "y")]
    path = tempfile.mkdtemp(prefix="warc-", dir="/tmp") + "/archives"
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), path)
    assert {(r.page_id, r.refers_to) for r in warc.read_archives(spark, path).collect()} == {
        (low, None), (low + 2, low), (low + 5, None)}


def _check_packing(rows, size):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= size
    return len(sequences)


def test_packed_pieces_hold_the_tokens(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "Hello world", "two  blanks\n\n and\tmore ", "it's <|endoftext|> 'd", "\x01 é　x", "a\nb c\n", "word " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = packing.packed_documents(docs, path).collect()
    _check_packing(rows, 1024)
    tokenizer = Tokenizer.from_file(path)
    for i, t in enumerate(texts):
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4")
        own, start = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece), 0
        for r in own:
            assert r.start == start and r.ids_crc32 == zlib.crc32(ids[start:start + r.length].tobytes())
            start += r.length
        assert start == len(ids) and all(r.length == 1024 for r in own[1:])
    assert packing.packed_documents(docs.limit(0), path).count() == 0


def test_partitions_with_gaps_are_packed_again(spark):
    rng = np.random.default_rng(2)
    rows = [(i, 0, 0, int(n), 0) for i, n in enumerate(rng.integers(200, 700, 4000))]
    pieces = spark.createDataFrame(rows, "doc_id bigint, piece int, start bigint, length int, ids_crc32 bigint")
    packed = packing.pack(pieces, per_partition=100).collect()
    assert sorted(r.doc_id for r in packed) == list(range(4000))
    used, bound = _check_packing(packed, 1024), packing.lower_bound([r[3] for r in rows], 1024)
    assert bound <= used <= 1.04 * bound


def test_open_pieces_stay_dealt_over_partitions(spark):
    # Many pieces of one length leave gaps that no packing closes.
    rng = np.random.default_rng(3)
    lengths = [400 if i % 3 == 0 else int(n) for i, n in enumerate(rng.integers(300, 1000, 6000))]
    pieces = spark.createDataFrame([(i, 0, 0, n, 0) for i, n in enumerate(lengths)],
                                   "doc_id bigint, piece int, start bigint, length int, ids_crc32 bigint")
    packed = packing.pack(pieces, per_partition=200).collect()
    assert sorted((r.doc_id, r.length) for r in packed) == list(enumerate(lengths))
    used, whole = _check_packing(packed, 1024), packing.best_fit(np.array(lengths), 1024).max() + 1
    assert used <= 1.02 * whole
    # The upper bits of a sequence id name the round and the partition that packed it.
    assert max(Counter(r.sequence_id >> 28 for r in packed).values()) <= 300


def test_lower_bound_holds():
    assert packing.lower_bound([], 10) == 0
    assert packing.lower_bound([6, 6, 6], 10) == 3
    assert packing.lower_bound([4, 4, 4], 10) == 2
    rng = np.random.default_rng(1)
    for _ in range(200):
        lengths = rng.integers(1, 11, 12)
        assert packing.lower_bound(lengths, 10) <= packing.best_fit(lengths, 10).max() + 1

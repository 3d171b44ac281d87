"""Byte-level BPE token ids at corpus speed.

The ids are those of the tokenizer file. Texts are cut where no token can cross (a
single blank or line break between words), and a dictionary keeps the ids of the
words seen first, which are the frequent ones; only new words go through the merges.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import numpy as np
import tiktoken

# How the tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_WORDS = 600_000

_BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_ODD_BLANK = _BLANK.replace(" ", "").replace("\t-\r", "\t\x0b-\r")  # all but blank and line break
# Texts with other white space than single blanks and line breaks between words, or
# with the marks used below, are encoded as they are.
_IRREGULAR = re.compile(f"[{_BLANK}][{_BLANK}]|[{_ODD_BLANK}\x01\x02]|\\A[{_BLANK}]|[{_BLANK}]\\Z")


def _ranks(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Byte strings and special tokens of a byte-level BPE tokenizer file."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # The file writes bytes as printable characters: themselves where printable, the
    # others in order from code point 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    vocab = spec["model"]["vocab"]
    return {bytes(map(byte_of.__getitem__, w)): i for w, i in vocab.items() if w not in special}, special


class Encoder(dict):
    """Token ids of texts as little-endian unsigned 32-bit numbers in bytes."""

    def __init__(self, path: str):
        super().__init__()
        ranks, special = _ranks(path)
        self._special = re.compile("|".join(map(re.escape, special))) if special else None
        self._coder = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._line = self._plain("\n")

    def _plain(self, text: str) -> bytes:
        return array("I", self._coder.encode(text, allowed_special="all")).tobytes()

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Ids of new words. They are encoded together, one per line: a line break is
        a token of its own there, at which the ids are cut."""
        words = list(words)
        # A word is led by a blank, after \x01 by a line break, after \x02 by nothing.
        lines = "\n".join(w[1:] if w[0] in "\x01\x02" else " " + w for w in words)
        ids = np.array(self._coder.encode_ordinary(lines), np.uint32)
        data, line = ids.tobytes(), int.from_bytes(self._line, "little")
        cuts = [0, *((np.flatnonzero(ids == line) + 1) * 4).tolist(), len(data) + 4]
        return {w: (self._line if w[0] == "\x01" else b"") + data[a:b - 4] for w, a, b in zip(words, cuts, cuts[1:])}

    def encode(self, texts: list[str]) -> list[bytes]:
        regular = [bool(t) and not _IRREGULAR.search(t) and not (self._special and self._special.search(t))
                   for t in texts]
        parts = [("\x02" + t.replace("\n", " \x01")).split(" ") if ok else None for t, ok in zip(texts, regular)]
        new: set[str] = set()
        for p in parts:
            if p is not None:
                new.update(p)
        new.difference_update(self)
        extra = self._learn(new) if new else {}
        self.update(extra)
        out = [self._plain(t) if p is None else b"".join(map(self.__getitem__, p)) for t, p in zip(texts, parts)]
        if len(self) > KEPT_WORDS:  # full: the words of this batch are forgotten again
            for w in extra:
                del self[w]
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, kept for all tasks of a Python worker."""
    return Encoder(path)

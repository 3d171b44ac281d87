"""Token counts of texts: how many tokens a byte-level BPE tokenizer makes of each.

Only lengths are needed, so no ids leave the tokenizer. Texts are cut where white space
follows other text, where no token of such a tokenizer can cross. The parts (mostly
single words) that a worker sees first, among them all frequent ones, cost one look-up
each from then on; the other parts of a batch are encoded together.

Batches hold about the same number of characters, however long the single texts are:
short texts share a batch and long ones are spread over several.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BATCH_CHARS = 1 << 20
KEPT_PARTS = 100_000     # a Python worker remembers the lengths of so many parts
KEPT_PART_CHARS = 64     # longer parts are too rare to remember

# White space as byte-level tokenizers understand it.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PARTS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_CUT = re.compile(f"(?<=[^{_SPACE}])[{_SPACE}]")


def balanced(texts: Sequence[str], limit: int = BATCH_CHARS) -> Iterator[list[tuple[int, str]]]:
    """Batches of (text number, piece) of about ``limit`` characters each. A text that
    does not fit is continued in the next batch, cut at the first safe place after the
    limit; one without any such place stays whole."""
    batch: list[tuple[int, str]] = []
    size = 0
    for i, text in enumerate(texts):
        start = 0
        while len(text) - start > limit - size:
            cut = _CUT.search(text, start + limit - size)
            if cut is None:
                break
            yield [*batch, (i, text[start:cut.start()])]
            batch, size, start = [], 0, cut.start()
        batch.append((i, text[start:] if start else text))
        size += len(text) - start
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


class _Lengths(dict):
    """Tokens of the parts seen first; asked for any other part it notes it and answers 0."""

    def __init__(self) -> None:
        super().__init__()
        self.missed: list[str] = []

    def __missing__(self, part: str) -> int:
        self.missed.append(part)
        return 0


class Counter:
    """Numbers of tokens by one tokenizer file."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _Lengths()
        splits = self._tokenizer.pre_tokenizer
        if self._tokenizer.normalizer is not None or type(splits).__name__ != "ByteLevel" or splits.add_prefix_space:
            raise ValueError(f"{path} is no plain byte-level tokenizer, whose texts can be cut at white space")
        if any(re.search(f"[{_SPACE}]", t.content) or t.lstrip or t.rstrip or t.single_word
               for t in self._tokenizer.get_added_tokens_decoder().values()):
            raise ValueError(f"{path} has special tokens that depend on white space")

    def _lengths(self, texts: list[str]) -> map:
        return map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def count(self, texts: Sequence[str]) -> list[int]:
        """The number of tokens of each text."""
        totals, known = [0] * len(texts), self._known
        for batch in balanced(texts):
            cut = [_PARTS.findall(piece) for _, piece in batch]
            if len(known) < KEPT_PARTS:
                new = [p for p in set().union(*cut).difference(known) if len(p) <= KEPT_PART_CHARS]
                known.update(zip(new, self._lengths(new)))
            rest = []
            for (i, _), parts in zip(batch, cut):
                totals[i] += sum(map(known.__getitem__, parts))
                if known.missed:
                    # Still cut where one part follows another, so they count as before.
                    rest.append((i, "".join(known.missed)))
                    known.missed = []
            for (i, _), n in zip(rest, self._lengths([text for _, text in rest])):
                totals[i] += n
        return totals


@lru_cache(maxsize=2)
def _counter(path: str) -> Counter:
    """The counter of a tokenizer file, kept for all tasks of a Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    return Counter(path)


def n_tokens(text: Column, tokenizer: str | None = None) -> Column:
    """Number of tokens of each text; 0 for a NULL or empty one.

    No begin, end or other special tokens are added. A special token's string inside a
    text counts as that token. ``tokenizer`` is the path of a byte-level BPE tokenizer
    file that all executors can read; by default byte_bpe_50k.json in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(_counter(path).count(["" if t is None else t for t in texts]), dtype="int64")

    return count.asNondeterministic()(text)

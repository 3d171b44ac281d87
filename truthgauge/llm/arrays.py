"""Texts as NumPy arrays: code points, hashed character n-grams and hashed words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Odd multipliers that mix code points and words into hashes.
_MIX32 = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], dtype=np.uint32)
_MIX64 = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                   0xFF51AFD7ED558CCD], dtype=np.uint64)

SLICE_CHARS = 1 << 20


def slices(texts: Sequence[str], limit: int = SLICE_CHARS) -> Iterator[slice]:
    """Consecutive ranges of ``texts`` of about ``limit`` characters, to bound the
    arrays made from them. A longer text forms a range of its own."""
    start = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > limit:
            yield slice(start, i)
            start, size = i, 0
        size += len(t)
    if start < len(texts):
        yield slice(start, len(texts))


class Grams:
    """Hashed character n-grams of several texts, for one order ``n`` at a time."""

    def __init__(self, texts: Sequence[str], longest: int):
        # Each text is followed by blanks, so that no n-gram reaches the next text.
        pad = " " * longest
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        data = pad.join(texts) + pad
        self.points = np.frombuffer(data.encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = np.concatenate(([0], np.cumsum(self.lengths + longest)[:-1])).astype(np.int64)
        self._bounds = np.empty(2 * len(texts), np.int64)
        self._bounds[::2], self._bounds[1::2] = starts, starts + self.lengths

    def ids(self, n: int, bits: int) -> np.ndarray:
        """For each character position the hash, of ``bits`` bits, of the ``n`` characters from it on."""
        last = len(self.points) - n + 1
        h = self.points[:last] * _MIX32[0]
        for k in range(1, n):
            h ^= h >> np.uint32(15)
            h += self.points[k:k + last]
            h *= _MIX32[k % len(_MIX32)]
        h ^= h >> np.uint32(13)
        h *= _MIX32[n % len(_MIX32)]
        h >>= np.uint32(32 - bits)
        return h

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of the per-position ``values`` over each text."""
        out = np.add.reduceat(values, self._bounds, dtype=np.float64)[::2]
        return np.where(self.lengths > 0, out, 0.0)

    def inside(self, ids: np.ndarray) -> np.ndarray:
        """The ids that start inside any text, which leaves out the blanks between them."""
        return np.concatenate([ids[a:b] for a, b in self._bounds.reshape(-1, 2)])

    def of(self, i: int, ids: np.ndarray) -> np.ndarray:
        """The ids that start inside text ``i``."""
        return ids[self._bounds[2 * i]:self._bounds[2 * i + 1]]


_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
_BYTE = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = np.random.default_rng(11).integers(0, 1 << 63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and 64-bit hashes of the words in bytes that end with a blank."""
    blank = _BLANK[data]
    edge = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    if not blank[0]:
        edge = np.concatenate(([0], edge))
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    sizes = ends - starts
    at = np.flatnonzero(~blank)
    place = np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    parts = _BYTE[data[at]] * _PLACE[place & 4095]
    parts ^= parts >> np.uint64(29)
    h = np.add.reduceat(parts, np.cumsum(sizes) - sizes)
    return starts, mixed(h)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly over all bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX64[3]
    h = (h ^ (h >> np.uint64(29))) * _MIX64[4]
    return h ^ (h >> np.uint64(32))


def words(texts: Sequence[str], window: int = 1 << 22) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and offsets: the words of text i
    are ``hashes[offsets[i]:offsets[i + 1]]``. The bytes are read in windows cut
    at blanks, so that a very long text needs little more than its word hashes."""
    coded = [t.encode("utf-8", "surrogatepass") for t in texts]
    first = np.concatenate(([0], np.cumsum([len(c) + 1 for c in coded]))).astype(np.int64)
    data = np.frombuffer(b"\n".join(coded) + b"\n", np.uint8)
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = min(at + window, len(data))
        while not _BLANK[data[end - 1]]:
            gap = np.flatnonzero(_BLANK[data[end:end + window]])
            end = end + int(gap[0]) + 1 if len(gap) else min(end + window, len(data))
        s, h = _word_hashes(data[at:end])
        starts.append(s + at)
        hashes.append(h)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), first)


def shingle_sets(texts: Sequence[str], size: int = 5) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words. A
    text with fewer words has one shingle of all its words; one without words, none."""
    h, offsets = words(texts)
    runs = np.zeros(max(0, len(h) - size + 1), np.uint64)
    for k in range(size):
        runs += h[k:k + len(runs)] * _MIX64[k % len(_MIX64)]
    runs = mixed(runs)
    out = []
    for a, b in zip(offsets[:-1], offsets[1:]):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        elif b > a:
            own = h[a:b] * _MIX64[np.arange(b - a) % len(_MIX64)]
            out.append(mixed(np.add.reduce(own, keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.empty(0, np.uint64))
    return out

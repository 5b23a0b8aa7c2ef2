"""Word positions and n-gram hashes of whole texts, computed on Arrow buffers with NumPy.

Texts are UTF-8, so a word class that treats every non-ASCII character as part
of a word can be decided byte by byte.  Hashes are 64-bit; two different word
sequences share one with probability about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text that is worked on at once; the arrays made for it take about 60 times as much.
SLICE_BYTES = 256 << 10

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def _draws(seed: int, n: int) -> np.ndarray:
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed)) * _GOLDEN)


@dataclass(frozen=True)
class WordClass:
    """Which bytes belong to words, and the hash value of each byte."""

    member: np.ndarray
    value: np.ndarray


def _word_class(separators: list[int], fold_case: bool) -> WordClass:
    member = np.ones(256, dtype=bool)
    member[separators] = False
    value = _draws(1 << 32, 256)
    if fold_case:
        value[ord("A") : ord("Z") + 1] = value[ord("a") : ord("z") + 1]
    return WordClass(member, value)


_SPACES = [0x20, *range(0x09, 0x0E)]
_LETTERS_AND_DIGITS = {*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)}

#: Runs without ASCII white space, as written.
SPACED = _word_class(_SPACES, fold_case=False)
#: Runs without ASCII white space, A-Z equal to a-z.
SPACED_FOLDED = _word_class(_SPACES, fold_case=True)
#: Runs of ASCII letters, digits and non-ASCII characters, A-Z equal to a-z.
ALPHANUMERIC = _word_class([b for b in range(128) if b not in _LETTERS_AND_DIGITS], fold_case=True)


@dataclass(frozen=True)
class Words:
    """Words of several texts.  Text `t` has the words `first[t]:first[t + 1]`."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the `n` words from each word on, and whether they all lie in one text."""
        grams = window_hashes(self.hashes, n)
        end = np.repeat(self.first[1:], self.counts)[: len(grams)]
        return grams, np.arange(n, len(grams) + n) <= end


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of `n` values: lengths double, and two overlapping runs give the length asked for."""
    if len(hashes) < n:
        return hashes[:0]
    length, level = 1, hashes
    while length * 2 <= n:
        level = _joined(level[:-length], level[length:])
        length *= 2
    if length < n:
        level = _joined(level[: len(hashes) - n + 1], level[n - length :])
    return mix(level + np.uint64(n))


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a * _GOLDEN + b)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about `limit` bytes of text each (one row at least)."""
    ends = np.cumsum(_lengths(texts))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield start, stop
        start = stop


def _lengths(texts: pa.Array) -> np.ndarray:
    import pyarrow.compute as pc

    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after another, and where each text begins (and the last one ends)."""
    edges = np.concatenate([[0], np.cumsum(_lengths(texts))])
    texts = texts.cast(pa.large_string()).fill_null("")
    if not edges[-1]:
        return np.empty(0, np.uint8), edges
    skipped = int(np.frombuffer(texts.buffers()[1], np.int64, 1, texts.offset * 8)[0])
    return np.frombuffer(texts.buffers()[2], np.uint8, int(edges[-1]), skipped), edges


def run_hashes(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash of each run of byte values, the runs lying one after another."""
    if not len(sizes):
        return np.empty(0, np.uint64)
    offsets = np.cumsum(sizes) - sizes
    place = np.arange(len(values)) - np.repeat(offsets, sizes)
    weights = _draws(1 << 40, int(sizes.max())) | np.uint64(1)
    return mix(np.add.reduceat(values * weights[place], offsets) + sizes.astype(np.uint64))


@dataclass(frozen=True)
class PlacedWords(Words):
    """Words with their bytes: word `w` is `data[starts[w]:ends[w]]`, and text `t` is `data[edges[t]:edges[t + 1]]`."""

    data: np.ndarray
    edges: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array, kind: WordClass) -> PlacedWords:
    """Words of each text; a null text has none."""
    data, edges = text_bytes(texts)
    member = kind.member[data]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[edges] = True
    before = np.concatenate([[False], member])[:-1] & ~breaks[:-1]
    after = np.concatenate([member, [False]])[1:] & ~breaks[1:]
    starts, ends = np.flatnonzero(member & ~before), np.flatnonzero(member & ~after) + 1
    return PlacedWords(run_hashes(kind.value[data[member]], ends - starts), np.searchsorted(starts, edges), data, edges, starts, ends)

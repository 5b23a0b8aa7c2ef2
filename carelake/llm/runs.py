"""Repetitions inside a text: stretches of words that repeat with one period.

The words go into a suffix automaton.  Its links form a tree in which the path
from a prefix to the root holds all suffixes of that prefix.  Each appended word
recolours its path with its own position, as an access of a link-cut tree does:
the path then falls into segments that last occurred at one place each.  A
segment that is as long as the distance to that place is a square, two equal
stretches side by side, and a square extended both ways is a run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carelake.llm.words import SPACED, PlacedWords, mix, slices, split_words

#: Words in the shortest run that counts.
LEAST_WORDS = 12


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Longest string and suffix link of each state, and the state of each prefix; state 0 is the empty string."""
    longest, link, moves, prefixes = [0], [-1], [{}], []
    last = 0
    for word in words:
        new, at = len(longest), last
        longest.append(longest[last] + 1)
        link.append(0)
        moves.append({})
        while at >= 0 and word not in moves[at]:
            moves[at][word] = new
            at = link[at]
        if at >= 0:
            to = moves[at][word]
            if longest[to] > longest[at] + 1:
                copy = len(longest)
                longest.append(longest[at] + 1)
                link.append(link[to])
                moves.append(moves[to].copy())
                link[to] = copy
                while at >= 0 and moves[at].get(word) == to:
                    moves[at][word] = copy
                    at = link[at]
                to = copy
            link[new] = to
        prefixes.append(new)
        last = new
    return longest, link, prefixes


def _heavy_paths(longest: list[int], link: list[int]) -> list[int]:
    """The upper end of each state's heavy path; any way to the root touches few of these paths."""
    downwards = np.argsort(longest, kind="stable").tolist()
    below, heaviest = [1] * len(link), [0] * len(link)
    for state in reversed(downwards[1:]):
        parent = link[state]
        below[parent] += below[state]
        if not heaviest[parent] or below[state] > below[heaviest[parent]]:
            heaviest[parent] = state
    top = list(range(len(link)))
    for state in downwards[1:]:
        if heaviest[link[state]] == state:
            top[state] = top[link[state]]
    return top


def squares(words: list[int]) -> Iterator[tuple[int, int]]:
    """(last word, period) of the squares that end at each word, every primitive one among them."""
    longest, link, prefixes = suffix_automaton(words)
    top = _heavy_paths(longest, link)
    # Segments of each heavy path from its lower end up: length of the longest string, and where it ended last.
    segments = defaultdict(list)
    for end, state in enumerate(prefixes):
        while state > 0:
            length, path, covered = longest[state], segments[top[state]], 0
            while path and path[-1][0] <= length:
                covered, before = path.pop()
                if end - before <= covered:
                    yield end, end - before
            if path and covered < length and end - path[-1][1] <= length:
                yield end, end - path[-1][1]
            path.append((length, end))
            state = link[top[state]]


def runs(words: list[int], least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of all runs of `least` words or more that hold two periods, by start and period."""
    found: dict[tuple[int, int], int] = {}
    reach: dict[int, int] = {}
    for end, period in squares(words):
        if end <= reach.get(period, -1):
            continue  # inside the latest run of this period
        first, after = end - 2 * period + 1, end + 1
        while after < len(words) and words[after] == words[after - period]:
            after += 1
        while first and words[first - 1] == words[first - 1 + period]:
            first -= 1
        reach[period] = after - 1
        if after - first >= least:
            found[first, after] = min(period, found.get((first, after), period))
    return sorted(((first, after - first, period) for (first, after), period in found.items()), key=lambda run: (run[0], run[2]))


def repetitive_stretches(words: PlacedWords, least: int = LEAST_WORDS) -> Iterator[tuple[int, int]]:
    """Ranges of words that hold every run of `least` words or more, and leave out most others.

    Each half of a run recurs within half the run's length.  So all its words
    lie under sequences of half the least length that recur in the same text,
    at a distance of at most half of the stretch that such sequences cover.
    """
    size = (least + 1) // 2
    grams, inside = words.grams(size)
    at = np.flatnonzero(inside)
    owner = np.repeat(np.arange(len(words.counts)), words.counts)[at]
    keys = mix(grams[at] ^ mix(owner.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    distance = np.where(keys[order][1:] == keys[order][:-1], np.diff(at[order]), len(words.hashes))
    nearest = np.full(len(at), len(words.hashes))
    np.minimum.at(nearest, order[1:], distance)
    np.minimum.at(nearest, order[:-1], distance)
    held = np.flatnonzero(nearest < len(words.hashes))
    while len(held):
        first = np.flatnonzero(np.append(True, (np.diff(at[held]) > size) | (np.diff(owner[held]) > 0)))
        last = np.append(first[1:], len(held)) - 1
        lengths = at[held[last]] + size - at[held[first]]
        room = np.repeat(lengths, last - first + 1)
        near = (2 * nearest[held] <= room) & (room >= least)
        if near.all():
            yield from zip(at[held[first]].tolist(), (at[held[first]] + lengths).tolist())
            return
        held = held[near]


def _joined(words: PlacedWords, kept: np.ndarray) -> pa.Array:
    """The kept words of each text with single blanks between them."""
    sizes = words.ends - words.starts
    owner = np.repeat(np.arange(len(words.counts)), words.counts)
    left = np.flatnonzero(kept)
    followed = left[:-1][owner[left[:-1]] == owner[left[1:]]]
    data, mask = words.data.copy(), np.zeros(len(words.data), bool)
    inner = np.arange(int(sizes.sum())) + np.repeat(words.starts - (np.cumsum(sizes) - sizes), sizes)
    mask[inner] = np.repeat(kept, sizes)
    mask[words.ends[followed]], data[words.ends[followed]] = True, 0x20  # the byte after a word that others follow is a blank
    length = np.bincount(owner[left], sizes[left], len(words.counts)) + np.bincount(owner[followed], minlength=len(words.counts))
    offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(words.counts), [None, pa.py_buffer(offsets), pa.py_buffer(data[mask])]).cast(pa.string())


def collapsed(documents: DataFrame, least: int = LEAST_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, n_words, `runs` (start, length, period) and `kept`, the text with each run cut to one period.

    Words are runs without ASCII white space, as written, numbered from 0.  A
    run is a stretch with a smallest period of at most half its length, of
    `least` words or more, that no neighbouring word extends.  `runs` are sorted
    by start and period; words after the first period of any run are left out
    of `kept`.  Null and empty texts have no words and no runs.  Rows stay as
    they are, however often an id repeats.
    """
    source = documents.select(documents[key].alias("_key"), documents[text].cast("string").alias("_text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                words = split_words(batch.column(1).slice(a, b - a), SPACED)
                kept, found = np.ones(len(words.hashes), bool), []
                for first, after in repetitive_stretches(words, least):
                    for start, length, period in runs(words.hashes[first:after].tolist(), least):
                        kept[first + start + period : first + start + length] = False
                        found.append((first + start, length, period))
                table = np.array(found, np.int64).reshape(-1, 3)
                owner = np.searchsorted(words.first, table[:, 0], side="right") - 1
                table[:, 0] -= words.first[owner]
                values = pa.StructArray.from_arrays([pa.array(column) for column in table.T.copy()], ["start", "length", "period"])
                ends = np.searchsorted(owner, np.arange(b - a + 1)).astype(np.int32)
                yield pa.record_batch(
                    [batch.column(0).slice(a, b - a), pa.array(words.counts.astype(np.int64)), pa.ListArray.from_arrays(pa.array(ends), values), _joined(words, kept)],
                    ["_key", "n_words", "runs", "kept"],
                )

    kind = source.schema["_key"].dataType.simpleString()
    found = source.mapInArrow(search, f"_key {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, kept string")
    return found.withColumnRenamed("_key", key)

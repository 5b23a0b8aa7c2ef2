"""Ranked search over an index whose documents are grouped by length.

Documents of one length normaliser form a stratum.  Within it a term's postings
lie by how often the term occurs, so its share of a score is computed once for
all documents that hold it equally often.  The most that a stratum's documents
can score for an item tells which strata to visit first, and when to stop.

Each task lays such an index over its own documents and sends only its best
ones on.  Items are asked in blocks, so what a task knows of them is bounded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.buckets import distinct_runs
from carelake.llm.words import ALPHANUMERIC, slices, split_words
from carelake.llm.working import stored

#: Documents returned for each item, and items asked at a time.
BEST, BLOCK = 50, 1000
#: Postings in the index of a task; beyond that it searches them and begins a new one.
SEGMENT = 1 << 20


@dataclass(frozen=True)
class Items:
    """A block of items: their keys, all their terms, and each item's terms as places in `terms`."""

    keys: pa.Array
    terms: np.ndarray
    asked: np.ndarray
    first: np.ndarray


@dataclass(frozen=True)
class Collection:
    """Documents with terms, terms in all of them, and the weight of each asked term."""

    documents: int
    length: int
    weights: np.ndarray

    def normaliser(self, lengths: np.ndarray) -> np.ndarray:
        return 50 + 50 * lengths * self.documents // max(self.length, 1)


@dataclass
class Postings:
    """Asked terms in a number of documents: document, term and occurrences."""

    keys: list[pa.Array] = field(default_factory=list)
    lengths: list[np.ndarray] = field(default_factory=list)
    found: list[np.ndarray] = field(default_factory=list)
    size: int = 0
    documents: int = 0

    def add(self, keys: pa.Array, lengths: np.ndarray, found: np.ndarray) -> None:
        found[0] += self.documents
        self.keys.append(keys)
        self.lengths.append(lengths)
        self.found.append(found.astype(np.int32))
        self.size += found.shape[1]
        self.documents += len(lengths)


def _occurrences(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Terms in each text, and a table of text, asked term and how often it occurs there."""
    words = split_words(texts, ALPHANUMERIC)
    if not len(terms):
        return words.counts, np.empty((3, 0), np.int64)
    place = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
    hit = np.flatnonzero(terms[place] == words.hashes)
    owner = np.repeat(np.arange(len(texts)), words.counts)[hit]
    pairs, often = np.unique(owner * len(terms) + place[hit], return_counts=True)
    return words.counts, np.stack([pairs // len(terms), pairs % len(terms), often])


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end, one range after another."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class StratifiedIndex:
    """Postings by term, stratum and occurrences, with the most that a term adds in each stratum."""

    def __init__(self, postings: Postings, collection: Collection):
        self.weights = collection.weights
        normalisers, stratum = np.unique(collection.normaliser(np.concatenate(postings.lengths)), return_inverse=True)
        self.keys = pa.chunked_array(postings.keys)
        self.order = pc.rank(self.keys, tiebreaker="dense").to_numpy()
        document, term, often = np.concatenate(postings.found, axis=1)
        order = np.lexsort((often, stratum[document], term))
        self.document, term, often = document[order], term[order].astype(np.int64), often[order].astype(np.int64)
        place = term * len(normalisers) + stratum[self.document]
        first = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (often[1:] != often[:-1])))
        self.first = np.append(first, len(place))
        place, often = place[first], often[first]
        self.impact = 1_000_000_000 * often // (1000 * often + 20 * normalisers[place % len(normalisers)])
        # Runs of one term and stratum; the last of each has the most occurrences and so the greatest impact.
        runs = distinct_runs(place)
        self.runs = np.append(runs, len(place))
        self.stratum = place[runs] % len(normalisers)
        self.most = self.impact[self.runs[1:] - 1]
        self.terms = np.searchsorted(place[runs] // len(normalisers), np.arange(len(self.weights) + 1))
        self.strata = len(normalisers)

    def best(self, asked: np.ndarray, count: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the `count` best for the asked terms, equal scores by key; those below `least` may be missing."""
        starts, ends = self.terms[asked], self.terms[asked + 1]
        held, weight = _ranges(starts, ends), np.repeat(self.weights[asked], ends - starts)
        bounds = np.bincount(self.stratum[held], weight * self.most[held], self.strata).astype(np.int64)
        waiting = np.argsort(-bounds, kind="stable")
        documents, scores, step = np.empty(0, np.int64), np.empty(0, np.int64), 4
        while len(waiting := waiting[bounds[waiting] >= max(least, 1)]):
            visited = np.zeros(self.strata, bool)
            visited[waiting[:step]] = True
            waiting, step = waiting[step:], 2 * step
            chosen = visited[self.stratum[held]]
            groups = _ranges(self.runs[held[chosen]], self.runs[held[chosen] + 1])
            value = np.repeat(weight[chosen], np.diff(self.runs)[held[chosen]]) * self.impact[groups]
            sizes = np.diff(self.first)[groups]
            # Scores stay far below 2**53, so sums of doubles are exact.
            total = np.bincount(self.document[_ranges(self.first[groups], self.first[groups + 1])], np.repeat(value, sizes)).astype(np.int64)
            new = np.flatnonzero(total)
            documents, scores = np.concatenate([documents, new]), np.concatenate([scores, total[new]])
            chosen = np.lexsort((self.order[documents], -scores))[:count]
            documents, scores = documents[chosen], scores[chosen]
            if len(scores) == count:
                least = max(least, int(scores[-1]))
        return documents, scores


def _blocks(items: DataFrame, key: str, text: str) -> Iterator[Items]:
    """The items in blocks; rows that share a key are one item with the terms of all of them."""
    source = items.select(items[key].alias("item"), items[text].cast("string").alias("text"))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                words = split_words(batch.column(1).slice(a, b - a), ALPHANUMERIC)
                owner = pa.array(np.repeat(np.arange(a, b), words.counts))
                yield pa.record_batch([batch.column(0).take(owner), pa.array(words.hashes.view(np.int64))], ["item", "term"])

    kind = source.schema["item"].dataType.simpleString()
    asked = stored(source.mapInArrow(terms, f"item {kind}, term long").distinct())
    blocks = math.ceil(asked.select("item").distinct().count() / BLOCK)
    for block in range(blocks):
        table = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow()
        if table.num_rows:
            item = pc.rank(table["item"], tiebreaker="dense").to_numpy().astype(np.int64) - 1
            order = np.argsort(item, kind="stable")
            distinct, place = np.unique(table["term"].to_numpy().view(np.uint64), return_inverse=True)
            first = distinct_runs(item[order])
            keys = pa.concat_arrays(table["item"].take(pa.array(order[first])).chunks)
            yield Items(keys, distinct, place[order], np.append(first, len(item)))


def _collection(texts: DataFrame, terms: np.ndarray) -> Collection:
    """Counts over all documents."""
    shared = texts.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, length = np.zeros(len(shared.value), np.int64), 0, 0
        for batch in batches:
            for a, b in slices(batch.column(1)):
                lengths, found = _occurrences(batch.column(1).slice(a, b - a), shared.value)
                held += np.bincount(found[1], minlength=len(held))
                documents, length = documents + int((lengths > 0).sum()), length + int(lengths.sum())
        known = np.flatnonzero(held)
        places, counts = np.concatenate([known, [-1, -2]]), np.concatenate([held[known], [documents, length]])
        yield pa.record_batch([pa.array(places), pa.array(counts)], ["place", "count"])

    sums = texts.mapInArrow(count, "place long, count long").groupBy("place").agg(F.sum("count")).collect()
    counts = dict(map(tuple, sums))
    documents = counts.get(-1, 0)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(place, 0) + 1))) for place in range(len(terms))]
    return Collection(documents, counts.get(-2, 0), np.array(weights, np.int64))


def _best_of_tasks(texts: DataFrame, items: Items, collection: Collection, count: int, item_kind: str) -> DataFrame:
    """The best documents of each task: item, document, score."""
    shared = texts.sparkSession.sparkContext.broadcast((items, collection))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, collection = shared.value
        least = np.zeros(len(items.keys), np.int64)

        def found(postings: Postings) -> Iterator[pa.RecordBatch]:
            index = StratifiedIndex(postings, collection)
            results = []
            for item in range(len(items.keys)):
                documents, scores = index.best(items.asked[items.first[item] : items.first[item + 1]], count, int(least[item]))
                if len(scores) == count:
                    least[item] = max(least[item], scores[-1])  # documents below this have enough before them
                results.append((np.full(len(scores), item), documents, scores))
            item, documents, scores = [np.concatenate(x) for x in zip(*results)]
            keys = pa.concat_arrays(index.keys.take(pa.array(documents)).chunks)
            yield pa.record_batch([items.keys.take(pa.array(item)), keys, pa.array(scores)], ["_item", "_document", "score"])

        postings = Postings()
        for batch in batches:
            for a, b in slices(batch.column(1)):
                postings.add(batch.column(0).slice(a, b - a), *_occurrences(batch.column(1).slice(a, b - a), items.terms))
                if postings.size >= SEGMENT:
                    yield from found(postings)
                    postings = Postings()
        if postings.size:
            yield from found(postings)

    return texts.mapInArrow(search, f"_item {item_kind}, _document {texts.schema['_key'].dataType.simpleString()}, score long")


def ranked(
    documents: DataFrame, items: DataFrame, count: int = BEST, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The `count` best documents for each item: item key, rank from 1, document key, score.

    Terms are runs of letters, digits and non-ASCII characters, A-Z equal to
    a-z.  A term counts by its rarity, with less and less added the more often
    a document repeats it, and less in long documents.  Equal scores rank by
    document key, missing ones last.  Items and documents without terms give no
    rows, nor do documents that share no term with an item.  Item rows with one
    key are one item; document rows with one key are ranked one by one.
    """
    texts = documents.select(documents[key].alias("_key"), documents[text].cast("string").alias("_text"))
    kind = items.schema[item_key].dataType.simpleString()
    parts = [_best_of_tasks(texts, block, _collection(texts, block.terms), count, kind) for block in _blocks(items, item_key, item_text)]
    schema = f"_item {kind}, _document {texts.schema['_key'].dataType.simpleString()}, score long"
    found = reduce(DataFrame.unionAll, parts) if parts else documents.sparkSession.createDataFrame([], schema)
    place = F.row_number().over(Window.partitionBy("_item").orderBy(F.desc("score"), F.asc_nulls_last("_document")))
    best = found.withColumn("rank", place).where(F.col("rank") <= count)
    return best.select(F.col("_item").alias(item_key), "rank", F.col("_document").alias(key), "score")

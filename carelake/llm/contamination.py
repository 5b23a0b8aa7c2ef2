"""Benchmark passages in training texts, found by winnowing.

From the k-gram hashes under each window of consecutive words only the smallest
is kept.  Equal windows keep equal hashes, so every shared passage of a window's
length or more meets in a join of the kept hashes; the windows that hold them
are then compared as a whole, which gives the full extent of what is shared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.buckets import marked
from carelake.llm.words import ALPHANUMERIC, Words, slices, split_words
from carelake.llm.working import stored

WINDOW, GRAM = 13, 5

#: Size of the table that tells which hashes benchmarks keep, as a power of two; it holds at any number of items.
_BITS = 22

_FOUND = "start int, length int, kept long, content long"


def winnowed(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of `length` words: its first word, the smallest k-gram hash under it, and the hash of all of it."""
    gram = min(GRAM, length)
    kept, _ = words.grams(gram)
    content, inside = words.grams(length)
    spread, width = length - gram + 1, 1
    while width * 2 <= spread:
        kept, width = np.minimum(kept[:-width], kept[width:]), width * 2
    if width < spread:
        kept = np.minimum(kept[: len(kept) - spread + width], kept[spread - width :])
    first = np.flatnonzero(inside)
    return first, kept[: len(content)][first], content[first]


def benchmark_windows(items: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """Every window of every item: item, length, kept, content.  An item of fewer than `WINDOW` words is one window."""
    source = items.select(items[key].alias("item"), items[text].alias("text"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch.column(1), ALPHANUMERIC)
            lengths = np.minimum(words.counts, WINDOW)
            owner = np.repeat(np.arange(len(batch)), words.counts)
            for length in np.unique(lengths[lengths > 0]).tolist():
                first, kept, content = winnowed(words, length)
                mine = lengths[owner[first]] == length
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(owner[first[mine]])), pa.array(np.full(mine.sum(), length, np.int32)), pa.array(kept[mine].view(np.int64)), pa.array(content[mine].view(np.int64))],
                    ["item", "length", "kept", "content"],
                )

    kind = source.schema["item"].dataType.simpleString()
    return source.mapInArrow(windows, f"item {kind}, length int, kept long, content long").distinct()


def shared_windows(documents: DataFrame, windows: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, n_words and `found`, the windows that may be a benchmark's."""
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())
    table = documents.sparkSession.sparkContext.broadcast(marked(windows, F.col("kept").bitwiseAND((1 << _BITS) - 1), 1 << _BITS))
    source = documents.select(documents[key].alias("_key"), documents[text].alias("_text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = table.value
        for batch in batches:
            for a, b in slices(batch.column(1)):
                words = split_words(batch.column(1).slice(a, b - a), ALPHANUMERIC)
                parts = []
                for length in lengths:
                    first, kept, content = winnowed(words, length)
                    place = kept & np.uint64((1 << _BITS) - 1)
                    likely = bits[place.astype(np.int64)]
                    parts.append((first[likely], np.full(likely.sum(), length), kept[likely], content[likely]))
                first, length, kept, content = [np.concatenate(x) for x in zip(*parts)] if parts else [np.empty(0, np.int64)] * 4
                order = np.argsort(first, kind="stable")
                first = first[order]
                owner = np.searchsorted(words.first, first, side="right") - 1
                values = pa.StructArray.from_arrays(
                    [pa.array((first - words.first[owner]).astype(np.int32)), pa.array(length[order].astype(np.int32)), pa.array(kept[order].view(np.int64)), pa.array(content[order].view(np.int64))],
                    ["start", "length", "kept", "content"],
                )
                ends = np.searchsorted(first, words.first).astype(np.int32)
                yield pa.record_batch([batch.column(0).slice(a, b - a), pa.array(words.counts.astype(np.int64)), pa.ListArray.from_arrays(pa.array(ends), values)], ["_key", "n_words", "found"])

    kind = source.schema["_key"].dataType.simpleString()
    return source.mapInArrow(search, f"_key {kind}, n_words long, found array<struct<{_FOUND.replace(' ', ': ').replace(',:', ',')}>>")


def scan(documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document: key, n_words, n_hit (words inside a shared window) and the shared `items`, sorted as strings.

    Words are runs of letters, digits and non-ASCII characters, A-Z equal to
    a-z.  Null and empty texts have none and share nothing.  Documents with one
    key share what any of them shares; items with a null key count as hits but
    are not listed.
    """
    windows = stored(benchmark_windows(items, item_key, item_text))
    searched = stored(shared_windows(documents, windows, key, text))
    likely = searched.select("_key", F.explode("found").alias("one")).select("_key", "one.*")
    hits = likely.join(windows, ["kept", "content", "length"])
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    shared = hits.groupBy(F.col("_key").alias("_owner")).agg(
        F.array_sort(F.collect_set(span)).alias("_spans"), F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("_items")
    )
    covered = F.aggregate(
        "_spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda done, s: F.struct(F.greatest(done["end"], s["end"]).alias("end"), (done["total"] + F.greatest(s["end"] - F.greatest(s["start"], done["end"]), F.lit(0))).alias("total")),
        lambda done: done["total"].cast("long"),
    )
    return searched.join(shared, F.col("_key").eqNullSafe(F.col("_owner")), "left").select(
        F.col("_key").alias(key), "n_words", F.coalesce(covered, F.lit(0)).alias("n_hit"),
        F.coalesce("_items", F.array().cast("array<string>")).alias("items"),
    )


def contaminated(n_hit: str = "n_hit", n_words: str = "n_words"):
    """A document is contaminated when a twentieth of its words or more are a benchmark's."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))

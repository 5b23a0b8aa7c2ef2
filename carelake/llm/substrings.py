"""Passages repeated across documents, removed wherever an earlier document holds them.

Windows of words are searched level by level, each twice as long as the one
before: a window is looked at only if what repeats at half its length leaves it
a chance.  Documents are dealt into blocks by their id.  A block sends the
hashes of its windows to where equal ones meet and hears back which of them
occur elsewhere, so texts move once and common passages count once for a block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.buckets import binary_parts, bucket_bits, cuts, distinct_runs, joined
from carelake.llm.words import SPACED, slices, split_words, window_hashes

WINDOW, SHORTEST = 13, 5
_NO_KEY = np.iinfo(np.int64).max


def levels(window: int) -> list[int]:
    """Window lengths from the shortest: each is half the next, rounded up."""
    lengths = [window]
    while (lengths[0] + 1) // 2 >= SHORTEST:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _least_under(hashes: np.ndarray, count: int) -> np.ndarray:
    """Smallest of each `count` consecutive hashes."""
    width = 1
    least = hashes
    while width * 2 <= count:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    return np.minimum(least[: len(hashes) - count + 1], least[count - width :]) if width < count else least


def _windows(texts: pa.Table, lengths: list[int], level: int, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes to compare at a level, with the id of their document.

    At the last level these are the windows themselves.  Before it, each window
    of the next level is stood for by the smallest hash of this level under it.
    """
    hashes, owners = [], []
    keys = texts["key"].fill_null(_NO_KEY).to_numpy()
    column = pa.concat_arrays(texts["text"].chunks) if texts.num_rows else pa.array([], pa.string())
    for a, b in slices(column):
        words = split_words(column.slice(a, b - a), SPACED)
        length, span = lengths[level], lengths[min(level + 1, len(lengths) - 1)]
        if len(words.hashes) < span:
            continue
        found = window_hashes(words.hashes, length)
        alive = np.ones(len(found), bool)
        if level:
            half = window_hashes(words.hashes, lengths[level - 1])
            alive = np.isin(_least_under(half, length - lengths[level - 1] + 1), repeated)
        if span > length:
            alive = _least_under(alive, span - length + 1)
            found = _least_under(found, span - length + 1)
        inside = np.arange(span, len(found) + span) <= np.repeat(words.first[1:], words.counts)[: len(found)]
        chosen = alive & inside
        hashes.append(found[chosen])
        owners.append(np.repeat(keys[a:b], words.counts)[: len(found)][chosen])
    return (np.concatenate(hashes), np.concatenate(owners)) if hashes else (np.empty(0, np.uint64), np.empty(0, np.int64))


def _sent(texts: pa.Table, heard: pa.Table | None, lengths: list[int], level: int, bits: int) -> pa.Table:
    """A block's distinct hashes by bucket, each with the smallest id that holds it, or (before the last level) whether several do."""
    repeated = joined(heard["hashes"], np.uint64)[0] if heard is not None else np.empty(0, np.uint64)
    hashes, owners = _windows(texts, lengths, level, repeated)
    order = np.lexsort((owners, hashes))
    hashes, owners = hashes[order], owners[order]
    starts = distinct_runs(hashes)
    first = owners[starts]
    several = owners[np.append(starts[1:], len(hashes))[: len(starts)] - 1] != first if len(starts) else np.empty(0, bool)
    hashes = hashes[starts]
    buckets, ends = cuts(hashes, bits)
    extra = first if level == len(lengths) - 1 else several.astype(np.uint8)
    block = texts["block"][0].as_py() if texts.num_rows else 0
    return pa.table({"bucket": pa.array(buckets), "block": pa.array(np.full(len(buckets), block, np.int32)), "hashes": binary_parts(hashes, ends), "extra": binary_parts(extra, ends)})


def _answered(sent: pa.Table, last: bool) -> pa.Table:
    """For each block, which of its hashes other documents hold; at the last level, which a document before all of its own holds."""
    hashes, rows = joined(sent["hashes"], np.uint64)
    extra, _ = joined(sent["extra"], np.int64 if last else np.uint8)
    order = np.argsort(hashes, kind="stable")
    starts = distinct_runs(hashes[order])
    sizes = np.diff(np.append(starts, len(hashes)))
    if last:
        told = np.repeat(np.minimum.reduceat(extra[order], starts), sizes) < extra[order]
    else:
        told = np.repeat((sizes > 1) | (np.maximum.reduceat(extra[order], starts) > 0), sizes)
    hashes, rows = hashes[order][told], rows[order][told]
    order = np.argsort(rows, kind="stable")
    hashes, rows = hashes[order], rows[order]
    starts = distinct_runs(rows)
    return pa.table({"block": sent["block"].take(pa.array(rows[starts])), "hashes": binary_parts(hashes, np.append(starts, len(rows)))})


def _cleaned(texts: pa.Table, heard: pa.Table, window: int) -> pa.Table:
    """Texts without the words under a window that an earlier document holds."""
    keys = texts["key"].fill_null(_NO_KEY).to_numpy()
    elsewhere, _ = joined(heard["hashes"], np.uint64)
    hashes, owners = _windows(texts, [window], 0, elsewhere)
    order = np.lexsort((owners, hashes))
    starts = distinct_runs(hashes[order])
    first = np.empty(len(hashes), np.int64)
    first[order] = np.repeat(owners[order][starts], np.diff(np.append(starts, len(hashes))))
    removed = (owners > first) | np.isin(hashes, elsewhere)
    at, n_words, n_removed, kept = 0, [], [], []
    for text in texts["text"]:
        words = (text.as_py() or "").encode().split()
        count = max(len(words) - window + 1, 0)
        starts = np.flatnonzero(removed[at : at + count])
        at += count
        if len(starts):
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + window, -1)
            covered = np.cumsum(change[:-1]) > 0
            left = [w for w, c in zip(words, covered.tolist()) if not c]
        else:
            left = words
        n_words.append(len(words))
        n_removed.append(len(words) - len(left))
        kept.append(b" ".join(left).decode())
    return pa.table({"key": texts["key"], "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "kept": pa.array(kept, pa.string())})


def without_repeats(documents: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, n_words, n_removed and `kept`, its remaining words joined by single blanks.

    A word goes if it lies in a window of `window` words whose sequence also
    starts in a document with a smaller id.  Words are runs without ASCII white
    space, as written.  Null texts have none.  Rows with equal ids don't count
    as earlier than each other, and rows without an id come last.
    """
    spark = documents.sparkSession
    bits, lengths = bucket_bits(spark), levels(window)
    identity = documents[key].cast("long")
    block = F.pmod(F.xxhash64(identity), F.lit(1 << bits)).cast("int")
    # Every level asks for the same rows dealt the same way, so Spark moves the texts once.
    texts = documents.select(block.alias("block"), identity.alias("key"), documents[text].cast("string").alias("text"))
    sent_schema, heard_schema = "bucket int, block int, hashes binary, extra binary", "block int, hashes binary"

    def begin(texts: pa.Table) -> pa.Table:
        return _sent(texts, None, lengths, 0, bits)

    sent = texts.groupBy("block").applyInArrow(begin, sent_schema)
    for level in range(1, len(lengths)):
        heard = sent.groupBy("bucket").applyInArrow(_answer(last=False), heard_schema)
        sent = texts.groupBy("block").cogroup(heard.groupBy("block")).applyInArrow(_extend(lengths, level, bits), sent_schema)
    heard = sent.groupBy("bucket").applyInArrow(_answer(last=True), heard_schema)

    def clean(texts: pa.Table, heard: pa.Table) -> pa.Table:
        return _cleaned(texts, heard, window)

    cleaned = texts.groupBy("block").cogroup(heard.groupBy("block")).applyInArrow(clean, "key long, n_words long, n_removed long, kept string")
    return cleaned.withColumnRenamed("key", key)


def _extend(lengths: list[int], level: int, bits: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def extend(texts: pa.Table, heard: pa.Table) -> pa.Table:
        return _sent(texts, heard, lengths, level, bits)

    return extend


def _answer(last: bool) -> Callable[[pa.Table], pa.Table]:
    def answer(sent: pa.Table) -> pa.Table:
        return _answered(sent, last)

    return answer

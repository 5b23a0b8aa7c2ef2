"""Near-duplicate texts: an exact join of their n-gram sets by Jaccard similarity.

All n-grams have one global order, the rare ones first.  Two similar sets must
share one of their first n-grams, which finds the candidates.  The order is then
cut into fragments: each fragment counts by itself what a pair shares in it, and
the sum over the fragments decides.  Equal sets are one set throughout, and a
group of similar sets is linked through its most typical member before any
other pairs are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.buckets import binary_parts, bucket_bits, cuts, distinct_runs, joined, marked
from carelake.llm.groups import connected
from carelake.llm.words import SPACED_FOLDED, mix, slices, split_words
from carelake.llm.working import stored

#: Words in an n-gram and the least similarity, in percent.
WORDS, PERCENT = 5, 80

#: Fragments of the global order in which overlaps are counted, and 64-bit words of finer ones in which only odd counts are marked.
FRAGMENTS, FINE = 8, 64
#: Cells of the table that tells how common n-grams are, and of the one that tells candidate sets, as powers of two.
_CELLS, _WANTED = 22, 24
#: N-grams in fewer texts than this count as rare.
_COMMON = 8
#: Candidate lists up to this length are compared in full at once.
_SHORT = 4
#: Members of a longer list that one task compares with as many others.
_BLOCK = 2048


def gram_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each slice of texts: its range, the distinct n-gram hashes text by text, and where each text's begin.

    A text with fewer words has its whole sequence as its one n-gram; a text
    without words has none.
    """
    for a, b in slices(texts):
        found = split_words(texts.slice(a, b - a), SPACED_FOLDED)
        counts = found.counts
        grams, inside = found.grams(words)
        owner = np.repeat(np.arange(b - a), counts)
        hashes, owners = [grams[inside]], [owner[: len(grams)][inside]]
        for length in range(1, words):
            grams, inside = found.grams(length)
            whole = inside & (counts[owner[: len(grams)]] == length) if len(grams) else inside
            hashes.append(grams[whole])
            owners.append(owner[: len(grams)][whole])
        hashes, owners = np.concatenate(hashes), np.concatenate(owners)
        order = np.lexsort((hashes, owners))
        hashes, owners = hashes[order], owners[order]
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])) if len(hashes) else np.empty(0, bool)
        yield a, b, hashes[new], np.searchsorted(owners[new], np.arange(b - a + 1))


def _set_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for each set; 0 for the empty one."""
    sums = np.append(np.uint64(0), np.cumsum(mix(hashes)))
    total = sums[first[1:]] - sums[first[:-1]]
    return np.where(np.diff(first) > 0, mix(total) >> np.uint64(1), 0).astype(np.int64)


def _each_set_once(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Texts of a slice that are the first with their set and have one."""
    _, where = np.unique(keys, return_index=True)
    return np.sort(where[keys[where] != 0])


def _members(first: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the n-grams of the chosen texts, and the rank of their text among these."""
    sizes = first[texts + 1] - first[texts]
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[texts] - ends + sizes, sizes), np.repeat(np.arange(len(texts)), sizes)


def _texts(documents: DataFrame, text: str) -> DataFrame:
    return documents.select(documents[text].cast("string").alias("text"))


def commonness(documents: DataFrame, words: int, text: str) -> np.ndarray:
    """How common n-grams are, as powers of two, by the upper bits of their hash; 0 for rare ones.

    Counts cover all texts.  They are of the upper 32 bits of the hashes, and
    n-grams share cells of the table, so a rare one may pass for common: that
    changes the order, which may be any, never a result.
    """
    bits = min(bucket_bits(documents.sparkSession), _CELLS)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, hashes, _ in gram_sets(batch.column(0), words):
                hashes = np.sort(hashes)
                buckets, ends = cuts(hashes, bits)
                yield pa.record_batch([pa.array(buckets), binary_parts((hashes >> np.uint64(32)).astype(np.uint32), ends)], ["bucket", "hashes"])

    def count(sent: pa.Table) -> pa.Table:
        hashes = np.sort(joined(sent["hashes"], np.uint32)[0])
        starts = distinct_runs(hashes)
        sizes = np.diff(np.append(starts, len(hashes)))
        common = sizes >= _COMMON
        cells = np.zeros(1 << (_CELLS - bits), np.uint8)
        place = (hashes[starts[common]] >> np.uint32(32 - _CELLS)) & np.uint32(len(cells) - 1)
        np.maximum.at(cells, place, np.log2(sizes[common]).astype(np.uint8))
        return pa.table({"bucket": sent["bucket"][:1], "cells": pa.array([cells.tobytes()], pa.binary())})

    counted = _texts(documents, text).mapInArrow(send, "bucket int, hashes binary").groupBy("bucket").applyInArrow(count, "bucket int, cells binary")
    table = np.zeros((1 << bits, 1 << (_CELLS - bits)), np.uint8)
    # The cells take 4 MB in all, whatever the number of texts.
    for row in counted.collect():
        table[row["bucket"]] = np.frombuffer(row["cells"], np.uint8)
    return table.ravel()


def _candidates(documents: DataFrame, words: int, percent: int, text: str, common: Broadcast) -> DataFrame:
    """Lists of sets that share one of their first n-grams: `list` and the members' key, size and rare n-grams."""
    bits = bucket_bits(documents.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, hashes, first in gram_sets(batch.column(0), words):
                keys = _set_keys(hashes, first)
                texts = _each_set_once(keys, first)
                at, owner = _members(first, texts)
                level = common.value[(hashes[at] >> np.uint64(64 - _CELLS)).astype(np.int64)]
                order = np.lexsort((hashes[at], level, owner))
                sizes = first[texts + 1] - first[texts]
                rank = np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                leading = order[rank <= np.repeat(sizes - (percent * sizes + 99) // 100, sizes)]
                rare = np.bincount(owner[level == 0], minlength=len(texts))
                leading = leading[np.argsort(hashes[at][leading], kind="stable")]
                chosen = owner[leading]
                member = np.column_stack([keys[texts][chosen], (sizes[chosen] << 32) | rare[chosen]]).ravel()
                buckets, ends = cuts(hashes[at][leading], bits)
                yield pa.record_batch([pa.array(buckets), binary_parts(hashes[at][leading], ends), binary_parts(member, ends * 2)], ["bucket", "hashes", "members"])

    return _texts(documents, text).mapInArrow(send, "bucket int, hashes binary, members binary")


def _pair_up(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Pairs to compare from the lists of a bucket: all in short lists, else every member with the most typical one.

    Members of longer lists are also returned as they are (list, key, size, and
    no partner), for what remains open after the first comparison.
    """

    def pair_up(sent: pa.Table) -> pa.Table:
        hashes, _ = joined(sent["hashes"], np.uint64)
        member = joined(sent["members"], np.int64)[0].reshape(-1, 2)
        order = np.lexsort((member[:, 0], member[:, 1] & 0xFFFFFFFF, hashes))
        hashes, key, size = hashes[order], member[order, 0], member[order, 1] >> 32
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (key[1:] != key[:-1])) if len(hashes) else np.empty(0, bool)
        hashes, key, size = hashes[new], key[new], size[new]
        starts = distinct_runs(hashes)
        counts = np.diff(np.append(starts, len(hashes)))
        rank = np.arange(len(hashes)) - np.repeat(starts, counts)
        length = np.repeat(counts, counts)
        left, right = [], []
        for step in range(1, _SHORT):
            later = np.flatnonzero((length <= _SHORT) & (rank >= step))
            left.append(later - step)
            right.append(later)
        later = np.flatnonzero((length > _SHORT) & (rank > 0))
        left.append(later - rank[later])
        right.append(later)
        a, b = np.concatenate(left), np.concatenate(right)
        close = 100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b])
        pairs = np.sort(np.column_stack([key[a], key[b]])[close], axis=1)
        pairs = np.unique(pairs, axis=0) if len(pairs) else np.empty((0, 2), np.int64)
        long = np.flatnonzero(length > _SHORT)
        rows = len(pairs) + len(long)
        return pa.table({
            "list": pa.array(np.append(np.zeros(len(pairs), np.int64), hashes[long].view(np.int64))),
            "a": pa.array(np.append(pairs[:, 0], key[long])),
            "b": pa.array(np.append(pairs[:, 1], size[long])),
            "pair": pa.array(np.arange(rows) < len(pairs)),
        })

    return pair_up


def _compared(documents: DataFrame, pairs: DataFrame, words: int, percent: int, text: str) -> DataFrame:
    """The pairs (a, b) of set keys that are similar enough: overlaps are counted by fragment and summed by pair."""
    spark = documents.sparkSession
    keys = pairs.select(F.explode(F.array("a", "b")).alias("key"))
    wanted = marked(keys, F.col("key").bitwiseAND((1 << _WANTED) - 1), 1 << _WANTED)
    packed = spark.sparkContext.broadcast(np.packbits(wanted))

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = np.unpackbits(packed.value).astype(bool)
        for batch in batches:
            for _, _, hashes, first in gram_sets(batch.column(0), words):
                keys = _set_keys(hashes, first)
                texts = _each_set_once(keys, first)
                texts = texts[asked[keys[texts] & ((1 << _WANTED) - 1)]]
                at, owner = _members(first, texts)
                part = owner * FRAGMENTS + (hashes[at] >> np.uint64(61)).astype(np.int64)
                starts = distinct_runs(part)
                grams = pa.ListArray.from_arrays(pa.array(np.append(starts, len(part)).astype(np.int32)), pa.array(hashes[at].view(np.int64)))
                row = part[starts] // FRAGMENTS
                yield pa.record_batch([pa.array(keys[texts][row]), pa.array((part[starts] % FRAGMENTS).astype(np.int32)), pa.array((first[texts + 1] - first[texts])[row]), grams], ["key", "fragment", "size", "grams"])

    cut = _texts(documents, text).mapInArrow(fragments, "key long, fragment int, size long, grams array<long>")
    cut = stored(cut.dropDuplicates(["key", "fragment"]))
    one = cut.select(F.col("key").alias("a"), "fragment", F.col("size").alias("size_a"), F.col("grams").alias("grams_a"))
    other = cut.select(F.col("key").alias("b"), "fragment", F.col("size").alias("size_b"), F.col("grams").alias("grams_b"))
    partial = pairs.join(one, "a").join(other, ["b", "fragment"]).select(
        "a", "b", "size_a", "size_b", F.size(F.array_intersect("grams_a", "grams_b")).alias("shared")
    )
    summed = partial.groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.max(F.col("size_a") + F.col("size_b")).alias("sizes"))
    return summed.where(100 * F.col("shared") >= percent * (F.col("sizes") - F.col("shared"))).select("a", "b")


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set keys that may be similar enough.

    Where one set has an odd and the other an even number of n-grams in a fine
    fragment, they differ there by one at least; pairs that differ too often to
    reach the similarity are left out.
    """
    one = sets.select(F.col("_set").alias("a"), F.col("n_shingles").alias("size_a"), F.col("odd").alias("odd_a"))
    other = sets.select(F.col("_set").alias("b"), F.col("n_shingles").alias("size_b"), F.col("odd").alias("odd_b"))
    return pairs.join(one, "a").join(other, "b").where(_near_enough("size_a", "odd_a", "size_b", "odd_b", percent)).select("a", "b")


def _near_enough(size: str, odd: str, other_size: str, other_odd: str, percent: int) -> Column:
    apart = reduce(lambda x, y: x + y, [F.bit_count(F.col(odd)[i].bitwiseXOR(F.col(other_odd)[i])) for i in range(FINE)])
    return (100 + percent) * apart <= (100 - percent) * (F.col(size) + F.col(other_size))


def _compare_open(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Possible pairs (a, b) between the members of two blocks of a list, or within one."""

    def compare(sent: pa.Table) -> pa.Table:
        key, size, group, block = (sent[c].to_numpy() for c in ("key", "size", "group", "block"))
        odd = sent["odd"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, FINE)
        one, other = sent["one"][0].as_py(), sent["other"][0].as_py()
        right = np.flatnonzero(block == other)
        pairs = [np.empty((0, 2), np.int64)]
        for i in np.flatnonzero(block == one):
            j = right[group[right] != group[i]]
            j = j[100 * np.minimum(size[j], size[i]) >= percent * np.maximum(size[j], size[i])]
            apart = np.bitwise_count(odd[j] ^ odd[i]).sum(axis=1, dtype=np.int64)
            j = j[(100 + percent) * apart <= (100 - percent) * (size[j] + size[i])]
            pairs.append(np.column_stack([np.minimum(key[j], key[i]), np.maximum(key[j], key[i])]))
        found = np.unique(np.concatenate(pairs), axis=0)
        return pa.table({"a": pa.array(found[:, 0]), "b": pa.array(found[:, 1])})

    return compare


def _still_open(lists: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Possible pairs of different groups in lists whose members the first comparison left apart.

    A list is cut into blocks of about `_BLOCK` members, and every two blocks
    are compared by themselves, so that no task holds a long list.
    """
    placed = lists.join(groups, F.col("key") == F.col("node"), "left").select("list", "key", "size", F.coalesce("component", "key").alias("group"))
    blocks = F.ceil(F.count(F.lit(1)) / _BLOCK).cast("int").alias("blocks")
    apart = placed.groupBy("list").agg(F.min("group").alias("low"), F.max("group").alias("high"), blocks).where("low < high")
    members = placed.join(apart.select("list", "blocks"), "list").join(sets.select(F.col("_set").alias("key"), "odd"), "key")
    members = members.withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    members = members.withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.select("list", F.least("block", "_with").alias("one"), F.greatest("block", "_with").alias("other"), "key", "size", "group", "block", "odd")
    return members.groupBy("list", "one", "other").applyInArrow(_compare_open(percent), "a long, b long").distinct()


def near_duplicates(documents: DataFrame, words: int = WORDS, percent: int = PERCENT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, n_shingles and component_id, the smallest id among its near-duplicates and theirs.

    Words are runs without ASCII white space, A-Z equal to a-z.  Two documents
    are linked when the intersection of their sets of distinct n-grams is at
    least `percent` hundredths of the union.  Documents without words, null
    ones too, are linked with nothing and are their own component.
    """
    source = documents.select(documents[key].alias("_key"), documents[text].cast("string").alias("_text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, hashes, first in gram_sets(batch.column(1), words):
                cell = np.repeat(np.arange(b - a), np.diff(first)) * (64 * FINE) + (hashes % np.uint64(64 * FINE)).astype(np.int64)
                odd = np.zeros((b - a) * FINE, np.uint64)
                np.bitwise_xor.at(odd, cell >> 6, np.uint64(1) << (cell & 63).astype(np.uint64))
                odd = pa.ListArray.from_arrays(pa.array(np.arange(b - a + 1, dtype=np.int32) * FINE), pa.array(odd.view(np.int64)))
                yield pa.record_batch(
                    [batch.column(0).slice(a, b - a), pa.array(np.diff(first)), pa.array(_set_keys(hashes, first)), odd], ["_key", "n_shingles", "_set", "odd"]
                )

    kind = source.schema["_key"].dataType.simpleString()
    described = stored(source.mapInArrow(describe, f"_key {kind}, n_shingles long, _set long, odd array<long>"))
    common = documents.sparkSession.sparkContext.broadcast(commonness(documents, words, text))
    sent = _candidates(documents, words, percent, text, common)
    found = stored(sent.groupBy("bucket").applyInArrow(_pair_up(percent), "list long, a long, b long, pair boolean"))
    sets = stored(described.where("_set <> 0").dropDuplicates(["_set"]).select("_set", "n_shingles", "odd"))
    pairs = stored(_possible(found.where("pair").select("a", "b").distinct(), sets, percent))
    links = stored(_compared(documents, pairs, words, percent, text))
    groups = connected(links)
    lists = found.where("not pair").select("list", F.col("a").alias("key"), F.col("b").alias("size"))
    rest = stored(_still_open(lists, groups, sets, percent))
    if not rest.isEmpty():
        groups = connected(links.union(_compared(documents, rest, words, percent, text)))
    placed = described.join(groups, F.col("_set") == F.col("node"), "left").withColumn("_group", F.coalesce("component", "_set"))
    placed = placed.select("_key", "n_shingles", F.when(F.col("_set") != 0, F.col("_group")).alias("_group"))
    least = placed.where("_group is not null").groupBy(F.col("_group").alias("_owner")).agg(F.min("_key").alias("_least"))
    return placed.join(least, F.col("_group") == F.col("_owner"), "left").select(
        F.col("_key").alias(key), "n_shingles", F.coalesce("_least", "_key").alias("component_id")
    )

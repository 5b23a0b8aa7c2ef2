"""Token sequences of bounded length, packed by best-fit decreasing.

Lengths are whole numbers up to the capacity, so all documents of one length are
alike to the packer.  It therefore packs counts of lengths, a table no larger
than the capacity, and describes the result in runs: so many pieces of this
length, from that rank on, go to these sequences.  Spark ranks the pieces and
joins them to the runs.  The packing equals that of placing every piece by
itself, at any number of documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.llm.words import SLICE_BYTES, run_hashes, slices, text_bytes
from carelake.llm.words import SPACED
from carelake.llm.working import shuffle_partitions, stored

CAPACITY = 1024
END_ID = 2

#: Characters around which a text must be encoded as a whole: white space beyond ASCII, and special tokens.
_WHOLE = r"<\||[\x1C-\x1F\x85\xA0\x{1680}\x{2000}-\x{200B}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
#: 1 for ASCII letters, 2 for visible ASCII characters that are neither letters, digits nor apostrophes, else 0.
_KIND = np.array([1 if chr(b).isalpha() else 2 if 0x20 < b < 0x7F and chr(b) not in "'0123456789" else 0 for b in range(128)] + [0] * 128, np.uint8)
#: Stretches that an encoder finds again, those it stores before it drops the others, and those it encodes at a time.
_SLOTS, _STORED, _AT_ONCE = 1 << 19, 1 << 20, 1 << 12


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer, remembering the ids of the latest stretches between white space.

    Such a tokenizer never joins characters across the start of a word and the
    space before it, so a text's ids are those of its stretches in order.  A
    stretch is remembered until another one takes its slot, so memory is bounded
    however many texts come.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._starts, self._sizes, self._ids = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint32)
        self._slot_hash, self._slot_index = np.zeros(_SLOTS, np.uint64), np.zeros(_SLOTS, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts = (texts[a : a + _AT_ONCE] for a in range(0, len(texts), _AT_ONCE))
        found = [e.ids for part in parts for e in self._tokenizer.encode_batch_fast(part, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum())), sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the number of ids of each; null texts have none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        whole = pc.match_substring_regex(texts, _WHOLE).to_numpy(zero_copy_only=False)
        ids, sizes = self._encode_stretches(pc.if_else(pa.array(whole), "", texts))
        if not whole.any():
            return ids, sizes
        others, lengths = self._encode(texts.filter(pa.array(whole)).to_pylist())
        at = np.repeat((np.cumsum(sizes) - sizes)[whole], lengths)
        sizes[whole] = lengths
        return np.insert(ids, at, others), sizes

    def _encode_stretches(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, edges = text_bytes(texts)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
        starts = _stretches(data, edges)
        sizes = np.diff(np.append(starts, len(data)))
        index = self._look_up(run_hashes(SPACED.value[data], sizes), starts, sizes, data)
        lengths = self._sizes[index]
        ends = np.cumsum(lengths)
        ids = self._ids[np.arange(ends[-1]) + np.repeat(self._starts[index] - ends + lengths, lengths)]
        return ids, np.diff(np.append(0, ends)[np.searchsorted(starts, edges)])

    def _drop_replaced(self) -> None:
        """Keeps the ids of those stretches that still have a slot."""
        filled = np.flatnonzero(self._slot_hash)
        index = self._slot_index[filled]
        starts, sizes = self._starts[index], self._sizes[index]
        ends = np.cumsum(sizes)
        self._ids = self._ids[np.arange(sizes.sum()) + np.repeat(starts - ends + sizes, sizes)]
        self._starts, self._sizes = ends - sizes, sizes
        self._slot_index[filled] = np.arange(len(filled))

    def _look_up(self, hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Index of each stretch among the stored ones; those without a slot are encoded and get one."""
        if len(self._starts) > _STORED:
            self._drop_replaced()
        slots = (hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
        index = self._slot_index[slots]
        missed = np.flatnonzero(self._slot_hash[slots] != hashes)
        if len(missed):
            _, where, which = np.unique(hashes[missed], return_index=True, return_inverse=True)
            at = missed[where]
            raw = data.tobytes()
            ids, lengths = self._encode([raw[a : a + n].decode() for a, n in zip(starts[at].tolist(), sizes[at].tolist())])
            index[missed] = len(self._starts) + which
            self._starts = np.append(self._starts, len(self._ids) + np.cumsum(lengths) - lengths)
            self._sizes, self._ids = np.append(self._sizes, lengths), np.append(self._ids, ids)
            self._slot_hash[slots[missed]] = hashes[missed]
            self._slot_index[slots[missed]] = index[missed]
        return index


def _stretches(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where stretches begin.

    At a run of white space, at its last character before a word, and at words
    not after a blank; within words, between ASCII letters and other visible
    ASCII characters.  Apostrophes don't part, as they may begin a contraction.
    """
    space = ~SPACED.member[data]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[edges] = True
    first, last = breaks[:-1], breaks[1:]
    space_before = np.append(False, space[:-1]) & ~first
    blank_before = np.append(False, data[:-1] == 0x20) & ~first
    word_after = np.append(~space[1:], False) & ~last
    kind = _KIND[data]
    parted = np.append(False, (kind[1:] ^ kind[:-1]) == 3) & ~first
    return np.flatnonzero(first | parted | (space & (~space_before | word_after)) | (~space & space_before & ~blank_before))


@lru_cache(maxsize=2)
def _encoder(path: str) -> Encoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)


def tokenised(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Pieces of every document: key, piece, start, length and ids (little-endian unsigned 32-bit).

    Every document, an empty or null one too, ends with `END_ID`.  One of more
    than `capacity` ids is cut into pieces of that length; its first piece holds
    the rest and may be shorter.  `tokenizer` is the path of a tokenizer file
    that every executor can open.
    """
    source = documents.select(documents[key].alias("_key"), documents[text].cast("string").alias("_text"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            for a, b in slices(batch.column(1), SLICE_BYTES * 2):
                ids, sizes = encoder.encode(batch.column(1).slice(a, b - a))
                ids, sizes = np.insert(ids, np.cumsum(sizes), END_ID), sizes + 1
                counts = -(-sizes // capacity)
                row = np.repeat(np.arange(b - a), counts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                first = sizes - (counts - 1) * capacity
                length = np.where(piece == 0, first[row], capacity)
                start = np.where(piece == 0, 0, first[row] + (piece - 1) * capacity)
                offsets = pa.py_buffer(np.append(0, np.cumsum(length) * 4).astype(np.int32))
                binary = pa.Array.from_buffers(pa.binary(), len(row), [None, offsets, pa.py_buffer(ids.astype("<u4"))])
                keys = batch.column(0).slice(a, b - a).take(pa.array(row))
                yield pa.record_batch([keys, pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), binary], names)

    names = [key, "piece", "start", "length", "ids"]
    kind = source.schema["_key"].dataType.simpleString()
    return source.mapInArrow(pieces, f"`{key}` {kind}, piece int, start long, length long, ids binary")


class OpenSequences:
    """Runs of sequences by remaining capacity, under a segment tree that finds the tightest one."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._filled = [0] * (2 * self._leaves)
        self._runs: dict[int, list[tuple[int, int]]] = {}

    def _change(self, room: int, by: int) -> None:
        at = room + self._leaves
        while at:
            self._filled[at] += by
            at //= 2

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self._runs.setdefault(room, []).append((first, count))
            self._change(room, 1)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """Removes a run with the least room that holds `length`: (room, first sequence, count)."""
        at = length + self._leaves
        while not self._filled[at]:
            while at & 1:
                at //= 2
            if not at:
                return None
            at += 1
        while at < self._leaves:
            at = 2 * at + (not self._filled[2 * at])
        room = at - self._leaves
        self._change(room, -1)
        return room, *self._runs[room].pop()


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Runs (length, first rank, last rank, pieces a sequence, first sequence, offset) that pack all pieces.

    Longer pieces come first; each goes to the open sequence with the least room
    that holds it, or opens one.
    """
    opened, sequences, runs = OpenSequences(capacity), 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            found = opened.take(length)
            each = (found[0] if found else capacity) // length
            room, first, count = found or (capacity, sequences, -(-left // each))
            if not found:
                sequences += count
            full = min(count, left // each)
            rest = left - full * each if full < count else 0
            for n, per, start in ((full, each, first), (1 if rest else 0, rest, first + full)):
                if n:
                    runs.append((length, rank, rank + n * per - 1, per, start, capacity - room))
                    opened.add(room - per * length, start, n)
                    rank, left = rank + n * per, left - n * per
            used = full + bool(rest)
            opened.add(room, first + used, count - used)
    return runs


def packed(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Adds sequence_id and offset to `pieces`, whose `length` is 1 to `capacity`.

    `order` names columns that identify a piece.  Pieces of one length are
    ranked in as many parts as there are shuffle partitions, so a length that
    most pieces share is spread evenly.
    """
    spark = pieces.sparkSession
    parts = shuffle_partitions(spark)
    table = stored(pieces.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int")))
    counts = table.groupBy("length", "_part").agg(F.count("*").alias("_count"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "_part", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_before"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_count").alias("n")).collect()}
    runs = spark.createDataFrame(
        best_fit_decreasing(totals, capacity), "length long, _first long, _last long, _each long, _sequence long, _offset long"
    )
    ranked = table.withColumn("_row", F.row_number().over(Window.partitionBy("length", "_part").orderBy(*order)) - 1)
    ranked = ranked.join(offsets, ["length", "_part"]).withColumn("_rank", F.col("_row") + F.col("_before"))
    # The runs are bounded by the square of the capacity, whatever the number of pieces.
    placed = ranked.join(F.broadcast(runs), (ranked["length"] == runs["length"]) & F.col("_rank").between(F.col("_first"), F.col("_last")))
    within = F.col("_rank") - F.col("_first")
    return placed.select(
        *[ranked[c] for c in pieces.columns],
        (F.col("_sequence") + F.floor(within / F.col("_each"))).cast("long").alias("sequence_id"),
        (F.col("_offset") + within % F.col("_each") * ranked["length"]).cast("long").alias("offset"),
    )

"""Hashes dealt out by value: arrays of them travel as binary columns, one row for each bucket."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.working import shuffle_partitions


def bucket_bits(spark: SparkSession) -> int:
    """About one or two buckets for each shuffle partition; their size falls as partitions are added."""
    return max(1, shuffle_partitions(spark).bit_length())


def cuts(sorted_hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets (the upper `bits` of a hash) that occur, and where each begins, with the end appended."""
    bucket = (sorted_hashes >> np.uint64(64 - bits)).astype(np.int32)
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else np.empty(0, np.int64)
    return bucket[starts], np.append(starts, len(bucket))


def binary_parts(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The parts of an array as binary values."""
    offsets = (starts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def joined(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column one after another, and the row of each."""
    parts = [np.frombuffer(v.as_buffer(), kind) for v in column]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    return np.concatenate(parts) if parts else np.empty(0, kind), np.repeat(np.arange(len(parts)), sizes)


def distinct_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Where each distinct value begins."""
    return np.flatnonzero(np.append(True, sorted_values[1:] != sorted_values[:-1])) if len(sorted_values) else np.empty(0, np.int64)


def marked(rows: DataFrame, place: Column, size: int) -> np.ndarray:
    """Which whole numbers under `size`, a multiple of 32768, `place` takes in any row; the driver gets one bit for each."""
    bitmaps = rows.select(place.cast("long").alias("place")).groupBy(F.shiftright("place", 15).alias("part")).agg(
        F.bitmap_construct_agg(F.col("place").bitwiseAND(32767)).alias("bits")
    )
    table = np.zeros((size >> 15, 4096), np.uint8)
    for row in bitmaps.collect():
        table[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return np.unpackbits(table, bitorder="little").astype(bool)

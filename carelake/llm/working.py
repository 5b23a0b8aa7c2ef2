"""Working tables on storage that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; a temporary one where none is set in a local session.

    On a cluster a folder of one machine would lose rows, so a missing setting is an error there.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder and not spark.sparkContext.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return folder or _local_folder()


def _local_folder() -> str:
    global _made
    _made = _made or tempfile.mkdtemp(prefix="carelake-")
    return _made


_made = ""


def stored(frame: DataFrame) -> DataFrame:
    """Writes the rows to a new Parquet table and reads them back.

    Later steps start from the table, so a lost executor costs only the step
    that was running, and a table read twice is computed once.
    """
    spark = frame.sparkSession
    path = f"{shared_folder(spark).rstrip('/')}/carelake-llm/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


#: Rows of a few numbers that are sent to every executor at most, some 50 MB.
SENT = 500_000


def listed(keys: DataFrame) -> DataFrame:
    """A table of short keys, stored; sent to every executor where it has `SENT` rows at most, else joined by a shuffle."""
    table = stored(keys)
    return F.broadcast(table) if table.count() <= SENT else table


#: Keys are marked in a table of so many bits, as a power of two: 4 MB.
_MARKS = 25


def left_joined(rows: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """Wide `rows` left-joined by `key`, a hash of 64 bits, with the short rows of a stored table.

    Up to `SENT` short rows are sent to every executor.  Where there are more,
    only those of `rows` are shuffled whose key may be in `found`.
    """
    if found.count() <= SENT:
        return rows.join(F.broadcast(found), key, "left")
    cell = F.col(key).bitwiseAND((1 << _MARKS) - 1)
    # A bitmap holds 32768 bits.
    part, place = F.shiftright(cell, 15), cell.bitwiseAND(32767)
    marks = stored(found.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(place).alias("_bits")))
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = rows.join(F.broadcast(marks), part == F.col("_part"), "left")
    known = F.coalesce(F.getbit(byte, place.bitwiseAND(7).cast("int")) == 1, F.lit(False))
    some, others = (marked.where(chosen).select(*rows.columns) for chosen in (known, ~known))
    return some.join(found, key, "left").unionByName(others, allowMissingColumns=True)


def unused(frame: DataFrame, name: str) -> str:
    """`name`, or one like it that no column of `frame` has."""
    while name.lower() in {c.lower() for c in frame.columns}:
        name = f"_{name}"
    return name


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

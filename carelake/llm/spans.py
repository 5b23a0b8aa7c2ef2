"""Places in a text where a pattern matches, as native column expressions.

Positions count Unicode characters from 0, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start: int, end: int, value: string>>"

#: Items of a long array that are worked on together, so that the time grows with its length alone.
BLOCK = 256


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed once, however often it is named."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def in_blocks(items: Column) -> Column:
    """An array cut into arrays of `BLOCK` items; at least one, which may be empty."""
    last = F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / BLOCK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(items, b * BLOCK + 1, BLOCK))


def before_each(numbers: Column, joined: Callable[[Column, Column], Column]) -> Column:
    """For each number what `joined` makes of those before it, beginning with 0."""
    start = F.struct(F.lit(0).alias("last"), F.array().cast("array<int>").alias("all"))
    add = lambda done, n: F.struct(joined(done["last"], n).alias("last"), F.concat(done["all"], F.array(done["last"])).alias("all"))
    return F.aggregate(numbers, start, add, lambda done: done["all"])


def located(text: Column, pattern: str | Column) -> Column:
    """Leftmost non-overlapping matches of `pattern`, in order; `pattern` must not match the empty string.

    Splitting at the matches gives the lengths between them, and so the positions.
    """
    pieces = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")),
    )

    def add(done: Column, piece: Column) -> Column:
        begin = done["at"] + piece["gap"]
        end = begin + F.length(piece["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), piece["value"].alias("value"))
        more = piece["value"].isNotNull()
        return F.struct(
            F.when(more, end).otherwise(begin).alias("at"),
            F.when(more, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"),
        )

    def placed(blocks: Column) -> Column:
        width = lambda block: F.aggregate(block, F.lit(0), lambda n, p: n + p["gap"] + F.coalesce(F.length(p["value"]), F.lit(0)))
        begins = before_each(F.transform(blocks, width), lambda a, b: a + b)
        start = lambda at: F.struct(at.alias("at"), F.array().cast(SPAN).alias("spans"))
        return F.flatten(F.zip_with(blocks, begins, lambda block, at: F.aggregate(block, start(at), add, lambda done: done["spans"])))

    return bound(pieces, lambda all: bound(in_blocks(all), placed))


def located_if(likely: Column, text: Column, pattern: str) -> Column:
    """`located` for texts that pass a cheaper test, else no spans."""
    return F.when(likely, located(text, pattern)).otherwise(F.array().cast(SPAN))


def labelled(spans: Column, kind: str, rank: int) -> Column:
    """Spans as structs that sort by start, then by the rank of their kind."""
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value")
        ),
    )


def written(spans: Column) -> Column:
    """Labelled spans as `kind:start:end`, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def value_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")

"""Secrets in texts: known key formats, and long strings that are random rather than written.

Each long string is read in the narrowest encoding that holds it.  Three tests
ask whether its characters could be uniform draws from that alphabet; repeated
and counted-up strings fail them.  What passes is weighed against ordinary
writing: how much likelier its letters, and its changes between letters and
digits, are in a random string than in a name made of words and numbers.
Strings are reported by length class, so that at most a set share of those
reported is expected to be ordinary (e-values with Benjamini and Hochberg's rule).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.llm import spans
from carelake.llm.working import stored

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGNED_VALUE = r"""(?s)^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(.*)$"""
ACCESS_KEY = r"AKIA[A-Z0-9]++"
HEXADECIMAL = r"(?<![0-9a-f])[0-9a-f]{32,}+"
LONG_STRING = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"

_DIGITS, _SMALL = "0123456789", "abcdefghijklmnopqrstuvwxyz"

#: Changes between small letters, capitals and digits in ordinary names, by character; a capital before a small letter is none.
CHANGES = 0.2

#: Encodings from the narrowest: characters, alphabet in order, kinds of letters, and the share of such changes in random strings.
ENCODINGS = (
    ("^[0-9a-f]+$", _DIGITS + "abcdef", 6, 0.47),
    ("^[0-9A-F]+$", _DIGITS + "ABCDEF", 6, 0.47),
    ("^[a-z]+$", _SMALL, 26, CHANGES),
    ("^[A-Z]+$", _SMALL.upper(), 26, CHANGES),
    ("^[A-Z2-7]+$", _SMALL.upper() + "234567", 26, 0.3),
    ("^[0-9a-z]+$", _DIGITS + _SMALL, 26, 0.4),
    ("^[0-9A-Z]+$", _DIGITS + _SMALL.upper(), 26, 0.4),
    ("^[A-Za-z]+$", _SMALL.upper() + _SMALL, 26, 0.25),
    ("^[0-9A-Za-z]+$", _DIGITS + _SMALL.upper() + _SMALL, 26, 0.45),
    ("^[0-9A-Za-z+/_-]+$", _SMALL.upper() + _SMALL + _DIGITS + "+/-_", 26, 0.45),
)

#: Letters a to z in a thousand letters of English.
ENGLISH = (82, 15, 28, 43, 127, 22, 20, 61, 70, 2, 8, 40, 24, 67, 75, 19, 1, 60, 63, 91, 28, 10, 24, 2, 20, 1)

#: Thousands of English letters that are counted beside those of the texts, for when these are few.
PRIOR = 10

#: Random strings that fail the battery by chance.
LEVEL = 0.002

#: Places where a string without signs changes its kind of character.
CHANGE = "(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"

#: Steps to a factor of two in which evidence is counted.
_GRID = 16


def base_spans(text: Column) -> Column:
    """Labelled spans of assigned values (8 characters or more), access keys (16) and hexadecimal runs (32)."""
    folded = F.lower(text)
    named = F.lit(False)
    for word in ("password", "passwd", "secret", "token", "apikey", "api_key"):
        named = named | folded.contains(word)
    assigned = F.filter(spans.located_if(named, text, ASSIGNED), lambda s: F.length(F.regexp_extract(s["value"], ASSIGNED_VALUE, 1)) >= 8)
    access = F.filter(spans.located_if(text.contains("AKIA"), text, ACCESS_KEY), lambda s: F.length(s["value"]) >= 16)
    hexadecimal = spans.located_if(text.rlike("[0-9a-f]{32}"), text, HEXADECIMAL)
    return F.array_sort(
        F.concat(spans.labelled(assigned, "assign", 0), spans.labelled(access, "access", 1), spans.labelled(hexadecimal, "hex", 2))
    )


def _tail(z: Column) -> Column:
    """Two-sided tail of the normal distribution, to about 0.005 of its value near 0 and the right order far out."""
    a = F.abs(z)
    return F.least(F.lit(1.0), F.exp(-0.717 * a - 0.416 * a * a))


def _places(value: Column, alphabet: Column) -> Column:
    return F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.position(c, alphabet) - 1)


def decoded(value: Column) -> Column:
    """Each character's place in the alphabet of the narrowest of `ENCODINGS` that holds the string."""
    coded = F.lit(None).cast("struct<size: int, codes: array<int>, letters: int, changes: double>")
    for fits, alphabet, letters, changes in reversed(ENCODINGS):
        found = F.struct(
            F.lit(len(alphabet)).alias("size"), _places(value, F.lit(alphabet)).alias("codes"), F.lit(letters).alias("letters"), F.lit(changes).alias("changes")
        )
        coded = F.when(value.rlike(fits), found).otherwise(coded)
    return coded


def _letters(texts: DataFrame, text: str) -> list[int]:
    body = F.lower(f"`{text}`")
    counts = texts.agg(*[F.sum(F.length(body) - F.length(F.replace(body, F.lit(c), F.lit("")))).alias(c) for c in _SMALL]).first()
    return [n or 0 for n in counts]


def letter_shares(texts: DataFrame, strings: DataFrame, text: str = "text") -> list[float]:
    """Share of each letter, a to z, in ordinary writing: all `texts` without the `value` of the `strings` found in them."""
    counts = [n - m + PRIOR * e for n, m, e in zip(_letters(texts, text), _letters(strings, "value"), ENGLISH)]
    return [n / sum(counts) for n in counts]


def evidence(value: Column, coded: Column, shares: list[float]) -> Column:
    """Natural logarithm of how much likelier the string is as a random one than as an ordinary one (at most that on average: an e-value)."""
    expected = F.array(*[F.lit(-math.log(s)) for s in shares])
    plain = F.regexp_replace(value, "[^0-9A-Za-z]", "")
    letters = F.filter(F.split(F.lower(F.regexp_replace(value, "[^A-Za-z]", "")), ""), lambda c: c != "")
    by_letter = F.aggregate(letters, F.lit(0.0), lambda total, c: total + F.get(expected, F.ascii(c) - 97)) - F.size(letters) * F.log(coded["letters"])
    changed = F.regexp_count(plain, F.lit(CHANGE))
    same = F.greatest(F.length(plain) - 1 - changed, F.lit(0))
    by_change = changed * F.log(coded["changes"] / CHANGES) + same * F.log((1 - coded["changes"]) / (1 - CHANGES))
    return by_letter + by_change - math.log(len(ENCODINGS))


def tested(strings: DataFrame) -> DataFrame:
    """Adds `p` to rows with a `value`: how likely its characters are as independent uniform draws.

    The smallest p-value, times three, of chi-squared over the alphabet's
    characters, runs above and below its middle, and correlation of neighbours.
    """
    coded = strings.withColumn("_coded", decoded(F.col("value"))).withColumn("_codes", F.col("_coded.codes")).withColumn("_size", F.col("_coded.size").cast("double"))
    n = F.size("_codes").cast("double")
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    counts = F.transform(F.array_distinct("_codes"), lambda c: F.size(F.filter("_codes", lambda x: x == c)).cast("double"))
    degrees = F.col("_size") - 1
    squares = total(F.transform(counts, lambda c: c * c)) * F.col("_size") / n - n
    # The variance of the statistic is exact also where few characters are expected of each kind.
    uneven = (squares - degrees) / F.sqrt(2 * degrees * (n - 1) / n)

    high = F.transform("_codes", lambda c: (c * 2 >= F.col("_size")).cast("int"))
    changes = total(F.zip_with(F.slice(high, F.lit(1), F.size("_codes") - 1), F.slice(high, F.lit(2), F.size("_codes") - 1), lambda a, b: F.abs(a - b).cast("double")))
    runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)

    centred = F.transform("_codes", lambda c: (c - (F.col("_size") - 1) / 2).cast("double"))
    products = total(F.zip_with(F.slice(centred, F.lit(1), F.size("_codes") - 1), F.slice(centred, F.lit(2), F.size("_codes") - 1), lambda a, b: a * b))
    serial = products / (F.sqrt(n - 1) * (F.col("_size") * F.col("_size") - 1) / 12)

    p = F.least(F.lit(1.0), 3 * F.least(_tail(F.greatest(uneven, F.lit(0.0))), _tail(runs), _tail(serial)))
    return coded.withColumn("p", p).drop("_coded", "_codes", "_size")


def random_strings(strings: DataFrame, shares: list[float], rate: float = 0.05) -> DataFrame:
    """Rows whose `value` is random, given the letters' `shares` in ordinary writing.

    Strings of letters alone, and others, are each judged in length classes
    (powers of two).  Of the strings reported from a class, a share of `rate` at
    most is expected to be ordinary.  Evidence is counted on a logarithmic grid,
    so what is ranked has a few thousand rows at any size.
    """
    weighed = strings.withColumn("_weight", evidence(F.col("value"), decoded(F.col("value")), shares) / math.log(2))
    graded = tested(weighed).withColumn("_class", F.struct(F.floor(F.log2(F.length("value"))), ~F.col("value").rlike("[0-9]"))).withColumn(
        "_grade", F.when(F.col("p") > LEVEL, F.floor(F.greatest(F.least("_weight", F.lit(100.0)), F.lit(-1.0)) * _GRID)).otherwise(-_GRID).cast("int")
    )
    counts = graded.groupBy("_class", "_grade").count()
    whole, above = Window.partitionBy("_class"), Window.partitionBy("_class").orderBy(F.desc("_grade"))
    limits = (
        counts.withColumn("_reported", F.sum("count").over(above)).withColumn("_all", F.sum("count").over(whole))
        .where(F.pow(F.lit(2.0), F.col("_grade") / _GRID) * rate * F.col("_reported") >= F.col("_all"))
        .groupBy("_class").agg(F.min("_grade").alias("_limit"))
    )
    return graded.join(F.broadcast(limits), "_class").where("_grade >= _limit").drop("_class", "_grade", "_limit", "_weight")


def scan(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `documents`: its key and the labelled spans `base` and `spans` (base ones and `random`).

    A null text counts as empty.  Strings are candidates for the tests when
    they have 20 characters or more and are not numbers; base spans are
    reported whether or not their value passes.  Rows that share a key share
    the random spans of all of them.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    lettered = lambda s: s["value"].rlike("[A-Za-z]")
    long = F.filter(spans.located_if(body.rlike("[A-Za-z0-9+/_-]{20}"), body, LONG_STRING), lettered)
    found = stored(documents.select(F.col(f"`{key}`").alias("_key"), base_spans(body).alias("base"), long.alias("_long")))
    strings = found.select("_key", F.explode("_long").alias("_span")).select("_key", "_span", F.col("_span.value").alias("value"))
    kept = random_strings(strings, letter_shares(documents, strings, text)).groupBy(F.col("_key").alias("_owner")).agg(F.collect_set("_span").alias("_random"))
    joined = found.join(kept, F.col("_key").eqNullSafe(F.col("_owner")), "left").select(F.col("_key").alias(key), "base", "_random")
    extra = spans.labelled(F.coalesce("_random", F.array().cast(spans.SPAN)), "random", 3)
    return joined.select(key, "base", F.array_sort(F.concat("base", extra)).alias("spans"))

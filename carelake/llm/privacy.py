"""Personal data in texts, and the words that give it away.

Addresses and numbers are found by their form.  A word in the same texts can
reveal the same person: if it hardly occurs elsewhere, whoever reads it can infer
the removed value.  How much a word discloses is its pointwise mutual information
with the value over all distinct texts, as a share of the value's own
information.  Words that disclose a value are replaced wherever they stand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm import spans
from carelake.llm.working import left_joined, stored

EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Kinds in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone")
REMOVED, GENERALISED = "term", "topic"

#: Shares of a value's information from which a word that discloses them is removed or generalised.
REMOVE_FROM = 0.8
GENERALISE_FROM = 0.6

#: Up to so many disclosing words are sent to every executor, some 50 MB; more are joined by a shuffle of all words.
SENT = 500_000

_LETTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def _small_parts(value: Column) -> Column:
    part = lambda p: F.regexp_replace(p, "^0+", "")
    return F.forall(F.split(value, r"\."), lambda p: (F.length(part(p)) < 3) | ((F.length(part(p)) == 3) & (part(p) <= "255")))


def base_spans(text: Column) -> Column:
    """Labelled spans of e-mail addresses, IP addresses, card numbers and phone numbers."""
    digits = lambda s: spans.value_digits(s["value"])
    email = spans.located_if(text.contains("@"), text, EMAIL)
    ip = F.filter(spans.located_if(text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"), text, IP), lambda s: _small_parts(s["value"]))
    card = F.filter(
        spans.located_if(text.rlike(r"[0-9](?:[\x20-]?[0-9]){13}"), text, CARD), lambda s: F.length(digits(s)).between(14, 19)
    )
    phone = F.filter(spans.located_if(text.contains("+"), text, PHONE), lambda s: F.length(digits(s)).between(10, 15))
    luhn = F.filter(card, lambda s: F.call_function("luhn_check", digits(s)))
    return F.array_sort(F.concat(*[spans.labelled(s, kind, i) for i, (s, kind) in enumerate(zip((email, ip, luhn, phone), KINDS))]))


def _words() -> Column:
    """Distinct words of a text as they are written, without those inside its base spans."""
    return F.array_distinct(F.regexp_extract_all(_masked(), F.lit(f"{_LETTER}+"), F.lit(0)))


def _masked() -> Column:
    """The text with blanks for its base spans, so that all places stay."""
    return _replaced(F.col("_body"), F.col("_base"), lambda length, kind: F.repeat(F.lit(" "), length), lambda length: F.repeat(F.lit(" "), length))


def values_found(texts: DataFrame) -> DataFrame:
    """Rows (_text, value): the values of each distinct text."""
    return texts.select("_text", F.explode(F.transform("_base", lambda s: F.lower(s["value"]))).alias("value")).distinct()


def disclosing_words(texts: DataFrame) -> DataFrame:
    """Rows (term, share): the words that disclose `GENERALISE_FROM` or more of some value's information.

    All counts are of distinct texts.  Every value is judged.  Where r words meet
    a value equally often, in n texts, chance may have brought them there: telling
    one of them from the others takes log2(2r) bits, to which each text
    contributes, so the estimate is lowered by log2(2r) / n.  A value that is in
    all texts has no information to disclose.
    """
    copies = stored(texts.groupBy("_text").agg(F.count("*").alias("copies")))
    n_all = float(copies.count())
    repeated = stored(copies.where("copies > 1"))
    terms = F.explode(F.array_distinct(F.transform(_words(), F.lower))).alias("term")
    # Each copy of a text counts for its part of one.
    weighted = texts.join(repeated, "_text", "left").select((1 / F.coalesce("copies", F.lit(1))).alias("weight"), terms)
    spread = weighted.groupBy("term").agg(F.round(F.sum("weight")).alias("n_term"))
    values = stored(values_found(texts))
    # Values of the same texts have the same counts, and are judged as one.
    place = [F.bit_xor(F.xxhash64("_text", F.lit(i))).alias(f"place{i}") for i in range(2)]
    placed = values.groupBy("value").agg(F.count("*").alias("n_value"), *place)
    one = ["n_value", "place0", "place1"]
    owners = values.join(placed.where(F.col("n_value") < n_all), "value").select("_text", *one).distinct()
    near = texts.where(F.size("_base") > 0).select("_text", terms).distinct()
    information = F.log2(n_all / F.col("n_value"))
    # No word that is in more texts than this allows can reach the share.
    possible = F.log2(n_all / F.greatest("n_value", "n_term")) >= GENERALISE_FROM * information
    met = near.join(spread, "term").join(owners, "_text").where(possible).groupBy(*one, "term", "n_term").agg(F.count("*").alias("n_both"))
    mutual = F.log2(n_all * F.col("n_both") / (F.col("n_value") * F.col("n_term")))
    suspects = stored(met.withColumn("mutual", mutual).where(F.col("mutual") >= GENERALISE_FROM * information))
    rivals = suspects.groupBy(*one, "n_both").agg(F.count("*").alias("rivals"))
    share = (F.col("mutual") - F.log2(2 * F.col("rivals")) / F.col("n_both")) / information
    judged = suspects.join(rivals, [*one, "n_both"]).groupBy("term").agg(F.max(share).alias("share"))
    return stored(judged.where(F.col("share") >= GENERALISE_FROM))


def _examined(documents: DataFrame, text: str) -> DataFrame:
    """`documents` row by row with `_base` and `_spans`, the labelled spans without and with disclosing words."""
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    texts = stored(documents.withColumns({"_text": F.xxhash64(body), "_base": base_spans(body)})).withColumn("_body", body)
    telling = disclosing_words(texts)
    written = texts.select("_text", F.explode(_words()).alias("word"))
    told = written.join(F.broadcast(telling) if telling.count() <= SENT else telling, F.lower("word") == F.col("term"))
    removed = F.col("share") >= REMOVE_FROM
    # Texts that share a hash by chance are searched for each other's words, which are to be replaced anywhere.
    listed = stored(told.groupBy("_text").agg(F.collect_set(F.when(removed, F.col("word"))).alias("_removed"), F.collect_set(F.when(~removed, F.col("word"))).alias("_general")))
    added = [_places(F.col("_removed"), REMOVED), _places(F.col("_general"), GENERALISED)]
    return left_joined(texts, listed, "_text").withColumn("_spans", F.array_sort(F.concat("_base", *added)))


def _places(words: Column, kind: str) -> Column:
    """Labelled spans of all places where one of `words` stands as a whole word."""
    pattern = F.concat(F.lit(f"(?<!{_LETTER})(?:"), F.array_join(words, "|"), F.lit(f")(?!{_LETTER})"))
    found = spans.located_if(F.size(words) > 0, _masked(), pattern)
    lowered = F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lower(s["value"]).alias("value")))
    return spans.labelled(lowered, kind, len(KINDS))


def scan(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `documents`: its key and the labelled spans `base` and `spans`.

    `spans` adds to the base spans the words that disclose a value of any text:
    `term` where a word is to be removed, `topic` where a general word can stand
    for it.  A null text counts as empty.
    """
    found = _examined(documents.select(F.col(f"`{key}`").alias("_key"), F.col(f"`{text}`").alias("_given")), "_given")
    return found.select(F.col("_key").alias(key), F.col("_base").alias("base"), F.col("_spans").alias("spans"))


def _replaced(text: Column, found: Column, mark: Callable[[Column, Column], Column], more: Callable[[Column], Column]) -> Column:
    """The text with `mark` of length and kind for each span, and `more` of the length by which an overlapping one goes on."""
    def replaced(part: Column, spans: Column, begin: Column) -> Column:
        """The part of the text from `begin` to the end of `spans`."""

        def add(done: Column, span: Column) -> Column:
            gap = F.substring(part, done["at"] - begin + 1, span["start"] - done["at"])
            return F.when(span["start"] < done["at"], F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["parts"], F.array(more(F.greatest(span["end"] - done["at"], F.lit(0))))).alias("parts"))).otherwise(
                F.struct(span["end"].alias("at"), F.concat(done["parts"], F.array(gap, mark(span["end"] - span["start"], span["kind"]))).alias("parts"))
            )

        start = F.struct(begin.alias("at"), F.array().cast("array<string>").alias("parts"))
        return F.aggregate(spans, start, add, lambda done: F.array_join(done["parts"], ""))

    def whole(blocks: Column) -> Column:
        ends = F.transform(blocks, lambda block: F.array_max(F.transform(block, lambda s: s["end"])))
        begins = spans.before_each(ends, F.greatest)
        parts = F.zip_with(blocks, begins, lambda block, begin: F.struct(block.alias("spans"), begin.alias("begin"), F.array_max(F.transform(block, lambda s: s["end"])).alias("end")))
        cut = lambda p: F.substring(text, p["begin"] + 1, F.greatest(p["end"] - p["begin"], F.lit(0)))
        done = F.transform(parts, lambda p: spans.bound(cut(p), lambda part: replaced(part, p["spans"], p["begin"])))
        return F.concat(F.array_join(done, ""), F.substring(text, F.array_max(ends) + 1, F.length(text)))

    return F.when(F.size(found) > 0, spans.bound(spans.in_blocks(found), whole)).otherwise(text)


def redacted(text: Column, found: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first decides."""
    return _replaced(text, found, lambda length, kind: F.concat(F.lit("["), kind, F.lit("]")), lambda length: F.lit(""))


def sanitised(documents: DataFrame, text: str = "text") -> DataFrame:
    """`documents` with personal data and disclosing words replaced in `text`; all rows and columns stay, null texts too."""
    others = [c for c in documents.columns if c != text]
    # The other columns travel in one, so that none of their names meets a name used here.
    rest = F.struct(F.lit(0).alias("none"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)])
    found = _examined(documents.select(rest.alias("_rest"), F.col(f"`{text}`").alias("_given")), "_given")
    clean = F.when(F.col("_given").isNotNull(), redacted(F.col("_body"), F.col("_spans")))
    return found.select(*[clean.alias(c) if c == text else F.col(f"_rest.c{others.index(c)}").alias(c) for c in documents.columns])

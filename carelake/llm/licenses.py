"""Licence notices in texts, found through a positional index of rare words.

The words of all templates are counted in the corpus, and each template is
looked up by its rarest ones (highest inverse document frequency).  Where such
a word stands in a text, its place in the template says where the template
would begin.  Where enough words agree on a beginning, the key phrases of the
template are compared there, so a notice with changed words is still found.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.notices import TEMPLATES, Template
from carelake.llm.spans import bound

#: Rare words by which a wording is looked up, and how many of them must agree on where it begins.
LOOKED_UP, AGREEING = 8, 5

#: Words by which a notice may be longer or shorter than its template between two places that are compared.
SHIFT = 2

#: Everything between words, which are runs of ASCII letters, digits and non-ASCII characters.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PLACES = "array<struct<start: int, phrase: string, label: string>>"


def _strings(values: Iterable[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def document_frequency(texts: DataFrame, vocabulary: list[str], text: str = "text") -> dict[str, int]:
    """In how many texts each vocabulary word stands; words that no text holds are left out."""
    words = F.split(F.translate(f"`{text}`", _UPPER, _LOWER), BETWEEN)
    held = texts.select(F.explode(F.array_intersect(words, _strings(vocabulary))).alias("word"))
    return {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}


def _begins(template: list[str], phrase: str) -> int:
    """Where the words of a key phrase first stand in a template."""
    words = phrase.split()
    return next(i for i in range(len(template)) if template[i : i + len(words)] == words)


def scan(documents: DataFrame, templates: Iterable[Template] = TEMPLATES, text: str = "text") -> DataFrame:
    """Adds n_words and `places`, an array of (start, phrase, label), to `documents`; columns of these names are replaced.

    Words are runs of letters, digits and non-ASCII characters, A-Z equal to
    a-z, counted from 0.  Templates without key phrases are reported at all
    their places, overlapping ones too.  Others are reported once for each
    notice, at the word where most of it would begin, which is negative where a
    text starts in the middle of a notice.  A null or empty text has no words.
    """
    templates = list(templates)
    seen = document_frequency(documents, sorted({w for t in templates for w in t.words.split()}), text)
    postings: dict[str, list[Column]] = {}
    facts, needed = [], set()
    for template in templates:
        words = template.words.split()
        keys = template.keys or (template.words,)
        required = {w for k in keys for w in k.split()}
        rarest = sorted((i for i, w in enumerate(words) if w in seen), key=lambda i: (seen[words[i]], -len(words[i]), i))
        rarest = rarest[: LOOKED_UP if template.keys else 2]
        agreeing = min(AGREEING, len(words)) if template.keys else min(2, len(words))
        if len(rarest) < agreeing or not required <= seen.keys():
            continue
        needed.add(min(required, key=lambda w: (len(w) < 4, seen[w], w)))
        for i in rarest:
            postings.setdefault(words[i], []).append(F.struct(F.lit(len(facts)).alias("template"), F.lit(i).alias("at")))
        facts.append(F.struct(
            F.lit(template.words).alias("phrase"), F.lit(template.label).alias("label"), F.lit(agreeing).alias("agreeing"),
            F.lit(SHIFT if template.keys else 0).alias("shift"),
            F.array(*[F.struct(F.lit(_begins(words, k)).alias("at"), _strings(k.split()).alias("words")) for k in keys]).alias("keys"),
        ))

    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    likely = reduce(lambda x, y: x | y, [F.lower(body).contains(w) for w in sorted(needed)], F.lit(False))
    split = documents.select(F.struct("*").alias("row"), F.split(body, BETWEEN, -1).alias("pieces"), likely.alias("likely"))
    edges = (F.get("pieces", F.lit(0)) == "").cast("long") + ((F.size("pieces") > 1) & (F.element_at("pieces", -1) == "")).cast("long")
    words = F.transform(F.filter("pieces", lambda w: w != ""), lambda w: F.translate(w, _UPPER, _LOWER))
    none = F.array().cast(_PLACES)
    places = F.when(F.col("likely"), bound(words, lambda w: _places(w, postings, F.array(*facts)))).otherwise(none) if facts else none
    kept = [F.col("row")[c].alias(c) for c in documents.columns if c.lower() not in ("n_words", "places")]
    return split.select(*kept, (F.size("pieces") - edges).alias("n_words"), places.alias("places"))


def _places(words: Column, postings: dict[str, list[Column]], facts: Column) -> Column:
    """Templates that stand in `words`: the postings of its rare words, intersected by where they let a template begin."""
    index = F.create_map(*[x for word, uses in sorted(postings.items()) for x in (F.lit(word), F.array(*uses))])
    fact = lambda found: F.get(facts, found["template"])
    hits = F.filter(F.transform(words, lambda w, i: F.struct(i.alias("at"), w.alias("word"))), lambda h: h["word"].isin(sorted(postings)))
    implied = F.flatten(F.transform(hits, lambda h: F.transform(
        index[h["word"]], lambda p: F.struct(p["template"].alias("template"), (h["at"] - p["at"]).alias("start"))
    )))

    def near(one: Column, other: Column) -> Column:
        return F.coalesce((one["template"] == other["template"]) & (other["start"] - one["start"] <= fact(one)["shift"]), F.lit(False))

    def stands(begin: Column, key: Column) -> Column:
        return F.when(begin >= 0, F.slice(words, begin + 1, F.size(key["words"])) == key["words"]).otherwise(False)

    def verified(found: Column) -> Column:
        moved = lambda key: F.exists(F.sequence(-fact(found)["shift"], fact(found)["shift"]), lambda d: stands(found["start"] + key["at"] + d, key))
        return F.forall(fact(found)["keys"], moved)

    # In order of template and beginning, as many words agree as lie within the shift.
    agreed = bound(F.sort_array(implied), lambda s: F.filter(s, lambda x, i: near(x, F.get(s, i + fact(x)["agreeing"] - 1))))
    once = bound(F.filter(agreed, verified), lambda s: F.filter(s, lambda x, i: (i == 0) | ~near(F.get(s, i - 1), x)))
    return F.sort_array(F.transform(once, lambda x: F.struct(x["start"].alias("start"), fact(x)["phrase"].alias("phrase"), fact(x)["label"].alias("label"))))

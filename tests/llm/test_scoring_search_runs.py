"""Language scores, ranked search and word runs through their jobs, compared with plain readings of the same rules."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from carelake.llm import language, queries, runs, search, spans
from pyspark.sql import functions as F

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _folder(spark, scratch, documents, items=()):
    spark.createDataFrame(documents, "doc_id long, text string, score string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(list(items), "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts of few words with odd characters, some null or empty, with a column whose name clashes."""
    draw = random.Random(5)
    words = ["the", "The", "of", "É", "é", "x1", "a-b", "c.", " ", "日本", "river", "stone", "~", "KK"]
    blanks = [" ", "\t", "\n", "  ", "\r\n", "\x0b"]
    rows = [(i, "".join(draw.choice(words) + draw.choice(blanks) for _ in range(draw.randrange(40))), "s") for i in range(150)]
    return rows + [(150, None, None), (151, "", "s"), (152, " \n ", "s"), (153, "the " * 3000, None)]


def _rank(documents, items, count):
    terms = {i: Counter(TERM.findall((t or "").translate(LOWER))) for i, t, _ in documents}
    held = Counter(w for c in terms.values() for w in c)
    n_all, length = sum(1 for c in terms.values() if c), sum(sum(c.values()) for c in terms.values())
    for item, text in items:
        scores = []
        for i, c in terms.items():
            m = 50 + 50 * sum(c.values()) * n_all // length
            score = sum(
                math.floor(1000 * math.log((2 * n_all + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m))
                for w in set(TERM.findall((text or "").translate(LOWER))) if c[w]
            )
            if score > 0:
                scores.append((-score, i))
        yield from ((item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:count]))


def test_ranked_documents(spark, scratch, odd_texts):
    items = [(1, "The river, of é"), (2, None), (3, "nothing known"), (4, "日本 x1 x1"), (5, "~ .")]
    found = queries.ranked_documents(spark, _folder(spark, scratch, odd_texts, items))
    assert sorted(map(tuple, found.collect())) == sorted(_rank(odd_texts, items, 50))


def test_search_over_several_indexes(spark, odd_texts, monkeypatch):
    # Small indexes, as tasks with many documents make them; the limit reaches the tasks with their function.
    documents = spark.createDataFrame(odd_texts, "doc_id long, text string, score string").repartition(5)
    items = [(i, text) for i, text, _ in odd_texts[:20]]
    found = search.ranked(documents, spark.createDataFrame(items, "item_id long, text string"), count=3)
    assert sorted(map(tuple, found.collect())) == sorted(_rank(odd_texts, items, 3))
    again = spark.createDataFrame([*items, *items, (None, "river")], "item_id long, text string")
    rows = search.ranked(documents, again, count=3).collect()
    assert sorted(tuple(r) for r in rows if r["item_id"] is not None) == sorted(_rank(odd_texts, items, 3))
    assert sum(r["item_id"] is None for r in rows) == 3
    assert search.ranked(documents, again.limit(0)).count() == search.ranked(documents.limit(0), again).count() == 0


def test_stopping_early_loses_no_document():
    """Strata that can't reach the best ones are left out, equal scores included."""
    import numpy as np
    import pyarrow as pa

    draw = np.random.default_rng(2)
    lengths = draw.integers(1, 400, 900)
    pairs = np.unique(draw.integers(0, 900 * 6, 2500))
    postings = search.Postings()
    postings.add(pa.array(draw.permutation(900)), lengths, np.stack([pairs // 6, pairs % 6, draw.integers(1, 4, len(pairs))]))
    index = search.StratifiedIndex(postings, search.Collection(900, int(lengths.sum()), np.array([5, 100, 900, 40, 7, 300])))
    for asked in ([0], [1, 2], [0, 1, 2, 3, 4, 5]):
        every, total = index.best(np.array(asked), 900, 0)
        best, scores = index.best(np.array(asked), 20, 0)
        assert best.tolist() == every[:20].tolist() and scores.tolist() == total[:20].tolist()


def _runs(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(least, 2 * period):
                found.setdefault((start, at - start + period), period)
            at += 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_of_random_words():
    draw = random.Random(7)
    for _ in range(400):
        words = [draw.randrange(draw.choice([1, 2, 3])) for _ in range(draw.randrange(50))]
        for least in (2, 5, 12):
            assert runs.runs(words, least) == _runs(words, least)


def test_repeated_runs(spark, odd_texts):
    draw = random.Random(8)
    looped = [(200 + i, "start " + " ".join(f"w{draw.randrange(99)}" for _ in range(i + 1)).join(["", " "] * 5) + " end", "s") for i in range(30)]
    rows = [*odd_texts, *looped, (153, "the " * 3000, None)]
    found = sorted(map(tuple, queries.repeated_runs(spark.createDataFrame(rows, "doc_id long, text string, score string")).collect()), key=str)
    expected = []
    for key, text, _ in rows:
        words = SPACED.findall(text or "")
        all_runs = _runs(words)
        gone = {i for start, length, period in all_runs for i in range(start + period, start + length)}
        digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
        longest = min(all_runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        expected.append((
            key, len(all_runs), *((*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4),
            digest("".join(f"{s},{n},{p}\n" for s, n, p in all_runs)), digest(" ".join(w for i, w in enumerate(words) if i not in gone)),
        ))
    assert found == sorted(expected, key=str) and any(r[1] for r in found)


def test_text_likelihood(spark, scratch, odd_texts):
    found = {r["doc_id"]: r for r in queries.text_likelihood(spark, _folder(spark, scratch, odd_texts)).collect()}
    tokens = {i: [*SPACED.findall((t or "").translate(LOWER)), None] for i, t, _ in odd_texts}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    counts = Counter(w for i, words in tokens.items() if not held_out[i] for w in words)
    total = counts.total()
    assert len(found) == len(tokens)
    for i, words in tokens.items():
        row = found[i]
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (held_out[i], len(words), sum(w in counts for w in words), total)
        assert math.isclose(row["base_score"], sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), abs_tol=1e-6)


def test_language_model_on_held_out_texts(spark):
    # Made-up sentences in which each word depends on the one before it.
    draw = random.Random(9)
    follow = {w: draw.sample(range(60), 3) for w in range(60)}
    rows = []
    for i in range(600):
        word, text = draw.randrange(60), []
        for _ in range(60):
            text.append(f"w{word}")
            word = draw.choice(follow[word])
        rows.append((i, " ".join(text)))
    documents = spark.createDataFrame([*rows, (None, "w1 w2"), (600, None)], "doc_id long, text string").repartition(4)
    held = language.scored(documents, F.col("doc_id") % 5 != 0).where(~F.col("learned"))
    better, plain, number = held.agg(F.sum("score"), F.sum("base_score"), F.count("*")).first()
    assert number == 122 and better > 0.75 * plain
    assert language.scored(documents, F.lit(False)).agg(F.max("n_known"), F.max("train_tokens"), F.max("base_score")).first()[:] == (0, 0, 0.0)
    assert language.scored(documents.limit(0), F.lit(True)).count() == 0


def test_rare_and_common_words_count_alike(spark, odd_texts, monkeypatch):
    documents = spark.createDataFrame(odd_texts, "doc_id long, text string, score string")
    sums = lambda: sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in language.scored(documents, F.col("doc_id") % 3 > 0).drop("score").collect())
    common = sums()
    monkeypatch.setattr(language, "SHARE", 4)
    assert sums() == common


def test_spans_beyond_one_block(spark):
    text = "é " + " ".join(f"{i} x" for i in range(3 * spans.BLOCK))
    found = spark.createDataFrame([(text,), ("",), ("none",)], "t string").select(spans.located(F.col("t"), "[0-9]+").alias("s")).collect()
    assert [tuple(s) for s in found[0]["s"]] == [(*m.span(), m.group()) for m in re.finditer("[0-9]+", text)] and found[1]["s"] == found[2]["s"] == []

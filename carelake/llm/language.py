"""How likely a text is: a maximum-entropy language model next to plain word frequencies.

Frequent words are symbols of their own, all others one symbol for each of 256
word endings.  A symbol is predicted in two steps, its class and then its place
in the class, each by a softmax over hashed features of the symbols before it:
single ones, a pair, and ones with a gap.  Within an ending, words count by
their frequency.

Every text that is learned from is used once.  Tasks follow the gradient on
their own texts; after each round Spark averages their weights, each row of
them by how often a task met it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.buckets import binary_parts, distinct_runs, joined
from carelake.llm.words import SPACED_FOLDED, slices, split_words
from carelake.llm.working import stored

#: Places in a class and classes; symbols in all, and the word endings among them.
WIDTH = 32
SYMBOLS, ENDINGS = WIDTH * WIDTH, 256
_WORDS = SYMBOLS - ENDINGS
#: Every text ends with this token; as a symbol it is the first.
_END = np.uint64(0)
#: Stands before the first token.
_START = SYMBOLS
#: Kinds of features, and rows of weights for each as a power of two.
KINDS, BITS = 4, 13
#: Rounds of training, tasks in each at most, tokens in a step, and the length of steps.
ROUNDS, TRAINERS, STEP, RATE = 4, 256, 2048, 0.1
#: Words that are at least 1 in 2**SHARE tokens are known to all tasks; there are at most 2**SHARE of them.
SHARE = 20
#: Distinct words that a task counts before it sends the counts on.
_COUNTED = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass(frozen=True)
class Lexicon:
    """Counts over all texts that are learned from.

    `words` are the common words, sorted, with their `counts` and `symbols`;
    `norms` is log10 of what shares out an ending among its words.
    """

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    norms: np.ndarray
    frequency: np.ndarray
    tokens: int
    distinct: int


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of each token, the end of a text included, and where each text's tokens begin."""
    words = split_words(texts, SPACED_FOLDED)
    last = _LOWER[words.data[words.ends - 1]].astype(np.int16)
    before = np.where(words.ends - words.starts > 1, _LOWER[words.data[np.maximum(words.ends - 2, 0)]], 0)
    first = words.first + np.arange(len(words.first))
    hashes, endings = np.zeros(first[-1], np.uint64), np.zeros(first[-1], np.int16)
    inner = np.ones(first[-1], bool)
    inner[first[1:] - 1] = False
    hashes[inner], endings[inner] = words.hashes, (last * 31 + before) % ENDINGS
    return hashes, endings, first


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each token occurs: word (its hash), ending, count."""

    def merged(parts: list[np.ndarray]) -> np.ndarray:
        table = np.concatenate(parts, axis=1)
        table = table[:, np.argsort(table[0], kind="stable")]
        starts = distinct_runs(table[0])
        return np.stack([table[0][starts], table[1][starts], np.add.reduceat(table[2], starts)]) if len(starts) else table

    def batch_of(table: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(column) for column in table], ["word", "ending", "count"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, parts, size = np.empty((3, 0), np.int64), [], 0
        for batch in batches:
            for a, b in slices(batch.column(0)):
                hashes, endings, _ = _tokens(batch.column(0).slice(a, b - a))
                words, at, counts = np.unique(hashes, return_index=True, return_counts=True)
                parts.append(np.stack([words.view(np.int64), endings[at].astype(np.int64), counts]))
                size += len(words)
                if size > max(_COUNTED // 4, held.shape[1]):
                    held, parts, size = merged([held, *parts]), [], 0
                    if held.shape[1] > _COUNTED:
                        yield batch_of(held)
                        held = held[:, :0]
        yield batch_of(merged([held, *parts]))

    found = texts.mapInArrow(count, "word long, ending long, count long")
    return found.groupBy("word").agg(F.first("ending").cast("int").alias("ending"), F.sum("count").alias("count"))


def lexicon(counts: DataFrame) -> Lexicon:
    """The common words and the totals; at most 2**SHARE words are common, whatever the size of the corpus."""
    tokens, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    common = counts.where(F.col("count") >= F.lit(tokens / (1 << SHARE))).select("word", "count").toArrow()
    words, often = common["word"].to_numpy().view(np.uint64), common["count"].to_numpy()
    # The most frequent words of all are common as well, unless no word is.
    order = np.lexsort((words, -often))
    chosen = order[words[order] != _END][: _WORDS - 1]
    order = np.argsort(words)
    symbols = np.full(len(words), -1, np.int64)
    symbols[chosen] = np.arange(1, len(chosen) + 1)
    symbols[words == _END] = 0
    frequency = np.zeros(SYMBOLS)
    frequency[symbols[symbols >= 0]] = often[symbols >= 0]
    own = [int(w) for w in words[symbols >= 0].view(np.int64)]
    others = counts.where(~F.col("word").isin(own)) if own else counts
    norms = np.zeros(ENDINGS)
    for row in others.groupBy("ending").agg(F.sum("count").alias("count"), F.count(F.lit(1)).alias("words")).collect():
        frequency[_WORDS + row["ending"]] = row["count"]
        norms[row["ending"]] = np.log10(row["count"] + row["words"] + 1)
    return Lexicon(words[order], often[order], symbols[order], norms, frequency, tokens, distinct)


def _encoded(texts: DataFrame, known: Lexicon) -> DataFrame:
    """Each text as symbols, with what common words add to the sums, and the other words with their occurrences."""
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        values = np.log10(np.append(known.counts, 0) + 1.0)
        for batch in batches:
            for a, b in slices(batch.column(2)):
                hashes, endings, first = _tokens(batch.column(2).slice(a, b - a))
                owner = np.repeat(np.arange(b - a), np.diff(first))
                place = np.searchsorted(known.words, hashes)
                place[place == len(known.words)] = 0
                common = known.words[place] == hashes if len(known.words) else np.zeros(len(hashes), bool)
                place = np.where(common, place, len(known.words))
                symbol = np.append(known.symbols, -1)[place]
                apart = (symbol < 0) & (hashes != _END)
                symbol = np.where(symbol >= 0, symbol, np.where(apart, _WORDS + endings, 0))
                total = lambda values, chosen: pa.array(np.bincount(owner[chosen], values[chosen], b - a).astype(float))
                every = np.ones(len(hashes), bool)
                rare = np.flatnonzero(~common)
                rare = rare[np.lexsort((hashes[rare], owner[rare]))]
                runs = np.flatnonzero(np.append(True, (np.diff(owner[rare]) > 0) | (hashes[rare][1:] != hashes[rare][:-1]))) if len(rare) else rare
                words = pa.StructArray.from_arrays(
                    [pa.array(hashes[rare[runs]].view(np.int64)), pa.array(np.diff(np.append(runs, len(rare))).astype(np.int32))], ["word", "times"]
                )
                ends = np.searchsorted(owner[rare[runs]], np.arange(b - a + 1)).astype(np.int32)
                yield pa.record_batch(
                    [
                        batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a), pa.array(np.diff(first)),
                        pa.array(np.bincount(owner[common], minlength=b - a)), total(values[place], every), total(values[place] - known.norms[endings], apart),
                        binary_parts(symbol.astype(np.uint16), first), pa.ListArray.from_arrays(pa.array(ends), words),
                    ],
                    ["_key", "_learn", "n_tokens", "_known", "_base", "_apart", "_symbols", "_rare"],
                )

    kind = texts.schema["_key"].dataType.simpleString()
    schema = f"_key {kind}, _learn boolean, n_tokens long, _known long, _base double, _apart double, _symbols binary, _rare array<struct<word: long, times: int>>"
    return texts.mapInArrow(encode, schema).withColumn("_row", F.monotonically_increasing_id())


class Model:
    """Weights of hashed features for both steps, added to the logarithms of plain frequencies."""

    def __init__(self, frequency: np.ndarray):
        self.weights = np.zeros((KINDS << BITS, WIDTH), np.float32)
        self.squares = np.zeros(KINDS << BITS, np.float32)
        table = (frequency + 0.5).reshape(WIDTH, WIDTH)
        self.classes = np.log(table.sum(axis=1)).astype(np.float32)
        self.places = np.log(table).astype(np.float32)

    def steps(self, symbols: np.ndarray, before: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rows of weights, plain logits and outcome for the class of each symbol, then for its place in the class."""
        one, two = before
        kind = symbols // WIDTH
        pair = lambda a, b: a * (SYMBOLS + 1) + b
        yield _rows(0, one, two, pair(one, two)), self.classes, kind
        yield _rows(3, pair(kind, one)), self.places[kind], symbols % WIDTH

    def logarithms(self, symbols: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Natural logarithm of each symbol's probability."""
        total = np.zeros(len(symbols))
        for rows, plain, outcome in self.steps(symbols, before):
            logits = self._logits(rows, plain)
            total += logits[np.arange(len(symbols)), outcome] - np.log(np.exp(logits).sum(axis=1))
        return total

    def _logits(self, rows: np.ndarray, plain: np.ndarray) -> np.ndarray:
        logits = plain + self.weights[rows[0]]
        for more in rows[1:]:
            logits += self.weights[more]
        return logits - logits.max(axis=1, keepdims=True)

    def learn(self, symbols: np.ndarray, before: np.ndarray, met: np.ndarray) -> None:
        """One step along the gradient; `met` counts how often each row was used."""
        weights, places = self.weights.reshape(-1), np.arange(WIDTH)
        for rows, plain, outcome in self.steps(symbols, before):
            gradient = np.exp(self._logits(rows, plain))
            gradient /= gradient.sum(axis=1, keepdims=True)
            gradient[np.arange(len(symbols)), outcome] -= 1
            square = np.square(gradient).mean(axis=1)
            for row in rows:
                np.add.at(self.squares, row, square)
                change = gradient * (RATE / np.sqrt(self.squares[row] + 1e-2))[:, None]
                np.subtract.at(weights, (row[:, None] * WIDTH + places).ravel(), change.ravel())
                np.add.at(met, row, 1)


def _rows(first: int, *values: np.ndarray) -> np.ndarray:
    """A row of weights for each value, in a range of rows for each kind of feature."""
    spread = (np.stack(values).astype(np.uint32) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    return spread.astype(np.int64) + (np.arange(first, first + len(values)) << BITS)[:, None]


def _histories(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Symbols with the two before each and the row of their text, some at a time."""
    symbols, owner = joined(batch.column("_symbols"), np.uint16)
    symbols = symbols.astype(np.int64)
    before = np.full((2, len(symbols)), _START)
    for gap in (1, 2):
        before[gap - 1, gap:] = np.where(owner[gap:] == owner[:-gap], symbols[:-gap], _START)
    for at in range(0, len(symbols), STEP):
        yield symbols[at : at + STEP], before[:, at : at + STEP], owner[at : at + STEP]


def trained(encoded: DataFrame, frequency: np.ndarray) -> Model:
    """Learns from each text once, a share of them in each round."""
    context = encoded.sparkSession.sparkContext
    model = Model(frequency)
    rows_in_part = 1 << BITS - 2

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, met = shared.value, np.zeros(KINDS << BITS, np.int64)
        own = Model.__new__(Model)
        own.__dict__.update(model.__dict__, weights=model.weights.copy(), squares=model.squares.copy())
        for batch in batches:
            for symbols, before, _ in _histories(batch):
                own.learn(symbols, before, met)
        rows = np.flatnonzero(met)
        starts = np.append(distinct_runs(rows // rows_in_part), len(rows))
        seen = met[rows].astype(np.float32)
        values = np.column_stack([seen, own.squares[rows] * seen, own.weights[rows] * seen[:, None]])
        yield pa.record_batch(
            [pa.array((rows[starts[:-1]] // rows_in_part).astype(np.int32)), binary_parts(rows.astype(np.int32), starts), binary_parts(values.reshape(-1), starts * (WIDTH + 2))],
            ["part", "rows", "sums"],
        )

    def average(table: pa.Table) -> pa.Table:
        rows, sums = joined(table["rows"], np.int32)[0], joined(table["sums"], np.float32)[0].reshape(-1, WIDTH + 2)
        order = np.argsort(rows, kind="stable")
        starts = distinct_runs(rows[order])
        total = np.add.reduceat(sums[order], starts)
        return pa.table({"rows": binary_parts(rows[order][starts], np.array([0, len(starts)])), "values": binary_parts(total[:, 1:] / total[:, :1], np.array([0, len(starts) * (WIDTH + 1)]))})

    for turn in range(ROUNDS):
        shared = context.broadcast(model)
        chosen = encoded.where(F.col("_learn") & (F.pmod(F.xxhash64("_row"), F.lit(ROUNDS)) == turn)).select("_symbols")
        found = chosen.coalesce(TRAINERS).mapInArrow(follow, "part int, rows binary, sums binary").groupBy("part").applyInArrow(average, "rows binary, values binary")
        for part in found.toLocalIterator():
            rows = np.frombuffer(part["rows"], np.int32)
            values = np.frombuffer(part["values"], np.float32).reshape(-1, WIDTH + 1)
            model.squares[rows], model.weights[rows] = values[:, 0], values[:, 1:]
    return model


def _modelled(encoded: DataFrame, model: Model) -> DataFrame:
    """log10 of the probability of each text's symbols."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros(len(batch))
            for symbols, before, owner in _histories(batch):
                total += np.bincount(owner, shared.value.logarithms(symbols, before), len(batch))
            yield pa.record_batch([batch.column("_row"), pa.array(total / np.log(10))], ["_scored", "_model"])

    return encoded.select("_row", "_symbols").mapInArrow(score, "_scored long, _model double")


def scored(documents: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, learned, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are runs without ASCII white space, A-Z equal to a-z, and the end of
    each text; null and empty texts have that alone.  `learn` tells which
    documents the counts and the model come from (null: not this one), and
    train_tokens is the number of tokens in them.  `n_known` tokens occur
    there.  `score` is the model's log10 probability of the text, `base_score`
    that of its tokens by frequency alone, with 1 added to every count and to
    that of unseen words.  Rows stay as they are, however often an id repeats.
    """
    texts = documents.select(documents[key].alias("_key"), F.coalesce(learn, F.lit(False)).alias("_learn"), documents[text].cast("string").alias("_text"))
    counts = stored(word_counts(texts.where("_learn").select("_text")))
    known = lexicon(counts)
    encoded = stored(_encoded(texts, known))
    model = trained(encoded, known.frequency)
    # Words that no text had add nothing: log10(0 + 1) is 0.  No word here is frequent, so none piles up in one task.
    rare = encoded.select("_row", F.explode("_rare").alias("one")).select("_row", "one.*")
    values = counts.where(F.col("count") < F.lit(known.tokens / (1 << SHARE))).select("word", F.log10(F.col("count") + F.lit(1.0)).alias("_value"))
    more = rare.join(values, "word").groupBy(F.col("_row").alias("_owner")).agg(F.sum("times").alias("_more"), F.sum(F.col("times") * F.col("_value")).alias("_added"))
    sums = encoded.select("_row", "_key", "_learn", "n_tokens", "_known", "_base", "_apart")
    found = sums.join(_modelled(encoded, model), F.col("_row") == F.col("_scored")).join(more, F.col("_row") == F.col("_owner"), "left")
    added = F.coalesce("_added", F.lit(0.0))
    share = float(np.log10(known.tokens + known.distinct + 1))
    return found.select(
        F.col("_key").alias(key), F.col("_learn").alias("learned"), "n_tokens", (F.col("_known") + F.coalesce("_more", F.lit(0))).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"), (F.col("_base") + added - F.col("n_tokens") * share).alias("base_score"),
        (F.col("_model") + F.col("_apart") + added).alias("score"),
    )

"""Corpus jobs over a data folder: each reads whole tables and reports one row per input row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import contamination, language, licenses, notices, packing, privacy, quality, runs, search, secrets, similarity, spans, substrings, urls, vectors


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _count(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, with the places of the three base phrases."""
    found = licenses.scan(_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("places", lambda p: p["phrase"].isin(list(notices.BASE_PHRASES)))
    starts = F.transform(base, lambda p: p["start"].cast("long"))
    named = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    longest = F.coalesce(F.array_max(F.transform("places", lambda p: F.size(F.split(p["phrase"], " ")))), F.lit(0))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        named(base).alias("base_labels"), named(F.col("places")).alias("labels"),
        (longest / (longest + 1)).cast("double").alias("score"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block verdict of every page by the example rules."""
    rules = urls.rules_table(spark, urls.EXAMPLE_RULES)
    judged = urls.judge(_table(spark, data_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", F.col("judged_host").alias("host"), F.col("judged_path").alias("path"), "rule", "verdict")


def _span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    return found.select(
        "doc_id", *[_count(F.col("base"), k) for k in kinds],
        F.sha2(spans.written(F.col("base")), 256).alias("base_sha256"), spans.written(F.col("spans")).alias("spans"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, and all spans with the words that disclose them."""
    return _span_report(privacy.scan(_table(spark, data_dir, "documents").select("doc_id", "text")), privacy.KINDS)


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by known format, and all spans with the random-looking strings."""
    return _span_report(secrets.scan(_table(spark, data_dir, "documents").select("doc_id", "text")), ("assign", "access", "hex"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's pieces in sequences of 1024 tokens; the tokenizer lies in the folder TOKENIZER_DIR."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = packing.tokenised(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.packed(digests, ["doc_id", "piece"])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is never trained on."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.train(documents, _table(spark, data_dir, "labels"))
    score = quality.scored(documents, model)
    return score.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and items that every document shares with the benchmark."""
    found = contamination.scan(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contamination.contaminated().alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 13-word windows that a document with a smaller id holds."""
    cleaned = substrings.without_repeats(_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word sequences agree to nine tenths."""
    return similarity.near_duplicates(_table(spark, data_dir, "documents"), words=3, percent=90)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.9 or more; one vector of each group is kept."""
    found = vectors.linked_vectors(_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty best documents for every benchmark item, to find what it may have been written from."""
    return search.ranked(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repeated_runs(documents: DataFrame) -> DataFrame:
    """The longest run of repeated words in every document, with digests of all runs and of the text without them."""
    found = runs.collapsed(documents)
    # The greatest of (length, -start, -period) is the longest run, the first of equal ones.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return found.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.start")).alias("start"), F.col("_longest.length").alias("length"), (-F.col("_longest.period")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("kept", 256).alias("collapsed_sha256"),
    )


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document by a language model and by word frequencies; a seventh is never learned from."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    found = language.scored(documents, ~held_out)
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

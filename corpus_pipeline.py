"""Corpus preparation from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns a
DataFrame, which is written as Parquet before the next stage reads it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import contamination, packing, privacy, quality, similarity
from carelake.llm.working import listed, stored, unused

#: Documents scoring below this are rejected.
LEAST_QUALITY = 0.3


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject; it learns from the labelled ones."""
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.probability(model, docs["text"]) >= LEAST_QUALITY)


def _with_digest(docs: DataFrame) -> tuple[DataFrame, str]:
    """`docs` with a hash of their text and its column: ids can be missing or repeated, and equal texts get equal decisions."""
    digest = unused(docs, "digest")
    return docs.withColumn(digest, F.xxhash64("text", F.length("text"))), digest


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, with the smallest id, of each group of near-duplicates (five-word sequences, similarity 0.8); rows alike in id and text are one."""
    rows, digest = _with_digest(docs)
    order = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), F.col(digest).alias("digest"))
    groups = similarity.near_duplicates(rows.select(order.alias("_order"), "text"), key="_order")
    copies = listed(groups.where("_order <> component_id").select("_order.id", F.col("_order.digest").alias("_copy")).distinct())
    same = lambda found: rows["doc_id"].eqNullSafe(found["id"]) & (rows[digest] == found["_copy"])
    # Rows alike in id and text are one key above; one of them stays.
    repeated = listed(rows.groupBy(F.col("doc_id").alias("id"), F.col(digest).alias("_copy")).count().where("count > 1").drop("count"))
    several = rows.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", digest])
    left = rows.join(repeated, same(repeated), "left_anti").unionAll(several)
    return left.join(copies, left["doc_id"].eqNullSafe(copies["id"]) & (left[digest] == copies["_copy"]), "left_anti").select(docs.columns)


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    rows, digest = _with_digest(docs)
    found = contamination.scan(rows.select(digest, "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), key=digest)
    return rows.join(listed(found.where(contamination.contaminated()).select(digest).distinct()), digest, "left_anti").select(docs.columns)


def private_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and the words that disclose it replaced; n_chars follows the text."""
    clean = privacy.sanitised(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their place in sequences of 1024 tokens."""
    pieces = packing.tokenised(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.packed(pieces, ["doc_id", "piece"])


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", unseen_documents),
    ("personal_data", private_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder, each to the stored result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs

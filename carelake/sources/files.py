"""Writing tables and reports to shared storage with Spark's writers."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MART_NAMES = ("utilization_monthly", "cost_drivers", "provider_performance", "member_rollup", "cohort_analysis")


def write_table(df: DataFrame, path: str, partition_by=()) -> None:
    """Replace the Parquet table at ``path``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


#: Rows of a few short columns that are sent to every executor at most, some 50 MB.
SHORT_TABLE_ROWS = 500_000


def stored_keys(df: DataFrame, path: str, most: int = SHORT_TABLE_ROWS) -> DataFrame:
    """Keys written to ``path`` for joins: sent to every executor when counted to be ``most`` or fewer, else joined by a shuffle."""
    write_table(df, path)
    keys = df.sparkSession.read.schema(df.schema).parquet(path)
    return F.broadcast(keys) if keys.count() <= most else keys


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Replace a header CSV export, as a single file for marts of bounded size."""
    (df.coalesce(1) if single_file else df).write.mode("overwrite").option("header", True).csv(path)


def write_json_document(df: DataFrame, path: str) -> None:
    """Replace a one-row JSON document (a report or metrics) at ``path``."""
    df.coalesce(1).write.mode("overwrite").json(path)


def write_text_document(df: DataFrame, path: str) -> None:
    """Replace a one-column text document at ``path``."""
    df.coalesce(1).write.mode("overwrite").text(path)


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def read_marts(spark: SparkSession, mart_dir: str, extra=()) -> dict[str, DataFrame]:
    """The five dashboard marts written by the mart build; a missing one is an error naming it.

    ``extra`` names further tables that the build stored beside them.
    """
    out = {}
    for name in (*MART_NAMES, *extra):
        df = read_if_present(spark, f"{mart_dir.rstrip('/')}/{name}")
        if df is None:
            raise FileNotFoundError(f"mart {name!r} not found under {mart_dir}; run the mart build first")
        out[name] = df
    return out


def read_request_files(spark: SparkSession, path: str, route: str = "predict") -> DataFrame:
    """Scoring payload files (one JSON document per file) as request rows for the scoring operators.

    ``route`` is ``predict`` for single records or ``predict_batch`` for
    ``{"records": [...]}`` documents; request ids follow the file names.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("_file"), F.col("value").alias("body"))
    return files.select(
        F.xxhash64("_file").alias("request_id"),
        F.current_timestamp().alias("received_at"),
        F.lit(route).alias("route"),
        "body",
    )

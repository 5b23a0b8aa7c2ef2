"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.sources.files import read_if_present


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = None,
                pattern: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Files arriving in ``folder`` as a stream, oldest first.

    ``pattern`` names a table in the folder, which may be one file or a folder of part files.
    """
    reader = spark.readStream.format(fmt).schema(schema).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(source_path(folder, pattern))


def source_path(folder: str, pattern: str | None) -> str:
    """The path to read; always a glob for a named table, so that a stream accepts a single file too."""
    if not pattern:
        return folder
    return f"{folder.rstrip('/')}/{pattern if '*' in pattern else f'{pattern[:-1]}[{pattern[-1]}]'}"


def state_folder(spark: SparkSession, folder: str, pattern: str | None, work_dir: str) -> str:
    """Where a stream over these files keeps its state: a new folder once a file it has seen was replaced or removed.

    Added files leave the folder as it is, so the stream resumes.
    """
    columns = ["path", "length", "modificationTime"]
    try:
        present = spark.read.format("binaryFile").load(source_path(folder, pattern)).select(columns)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        present = spark.createDataFrame([], "path string, length bigint, modificationTime timestamp")
    seen, generation = read_if_present(spark, f"{work_dir}/sources"), 0
    if seen is not None:
        generation = seen.agg(F.max("generation")).first()[0] or 0
        seen = seen.where(F.col("generation") == generation).select(columns)
        if not seen.join(present, columns, "left_anti").isEmpty():
            generation, seen = generation + 1, None
    new = present if seen is None else present.join(seen, columns, "left_anti")
    new.withColumn("generation", F.lit(generation)).write.mode("append").parquet(f"{work_dir}/sources")
    return f"{work_dir}/generation-{generation}"


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={int(batch_id)}"


def all_batches(spark: SparkSession, root: str) -> DataFrame | None:
    df = read_if_present(spark, root)
    return None if df is None else df.drop("batch_id")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Replace this batch's contribution under ``root``."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def run_until_caught_up(stream_writer, checkpoint: str):
    """Start with an available-now trigger, process everything present, and stop."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query

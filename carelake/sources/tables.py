"""Reading the raw tables with their declared types, bound by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.dates import as_date
from carelake.sources.schemas import (
    CLAIMS_SCHEMA,
    MEMBERS_SCHEMA,
    SCORE_REQUESTS_SCHEMA,
    TYPED_CLAIMS_SCHEMA,
)

# Text that CSV exports use for a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "<NA>", "#N/A", "#NA", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, with declared types.

    Values that do not fit the declared type become null instead of failing,
    so bad input still reaches the quality checks.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}")
    cols = []
    for f in schema.fields:
        src = df.schema[f.name].dataType
        c = F.col(f.name)
        if src != f.dataType:
            if isinstance(src, T.StringType) and isinstance(f.dataType, T.IntegralType):
                # Columns with gaps are often exported with whole numbers as 45.0.
                number = c.try_cast("decimal(38,10)")
                c = F.when(number == F.floor(number), number)
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return conform(spark.read.parquet(path), schema)
    if fmt == "csv":
        # Every column is read as text, so binding is by header name, not position.
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
        raw = raw.select(
            *[F.when(F.col(c).isin(*MISSING_TOKENS), None).otherwise(F.col(c)).alias(c) for c in raw.columns]
        )
        return conform(raw, schema)
    raise ValueError(f"unknown format {fmt!r}")


def read_members(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw member roster: 8 columns, nothing dropped or cleaned."""
    return _read(spark, path, MEMBERS_SCHEMA, fmt)


def read_claims(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw claims: 17 columns, dates still as delivered text."""
    return _read(spark, path, CLAIMS_SCHEMA, fmt)


def read_score_requests(spark: SparkSession, path: str) -> DataFrame:
    """Log of scoring calls: request_id, received_at, route, JSON body."""
    return conform(spark.read.parquet(path), SCORE_REQUESTS_SCHEMA)


def table_path(data_dir: str, name: str) -> str:
    """Location of one table in a data folder that holds ``<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_members(spark, table_path(data_dir, "members"))


def load_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_claims(spark, table_path(data_dir, "claims"))


def load_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_score_requests(spark, table_path(data_dir, "score_requests"))


def typed_claims(claims: DataFrame) -> DataFrame:
    """Claims with service and discharge dates as dates (null unless valid yyyy-MM-dd).

    Every other column keeps its value and declared type; one row out per row in.
    """
    cols = []
    for f in TYPED_CLAIMS_SCHEMA.fields:
        if f.name in ("service_date", "discharge_date"):
            cols.append(as_date(F.col(f.name), claims.schema[f.name].dataType).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return claims.select(*cols)


def register_tables(members: DataFrame, claims: DataFrame) -> None:
    """Expose typed ``members`` and ``claims`` to Spark SQL as temporary views."""
    conform(members, MEMBERS_SCHEMA).createOrReplaceTempView("members")
    typed_claims(claims).createOrReplaceTempView("claims")


# DuckDB SQL stating the same result over the raw claims, used by the tests.
TYPED_CLAIMS_SQL = """
SELECT claim_id, member_id,
       CASE WHEN regexp_full_match(service_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(service_date, '%Y-%m-%d') AS DATE) END AS service_date,
       CASE WHEN regexp_full_match(discharge_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(discharge_date, '%Y-%m-%d') AS DATE) END AS discharge_date,
       provider_id, provider_name, provider_specialty, diagnosis_group, procedure_group, admission_type,
       length_of_stay, prior_ed_visits_6m, medication_adherence, followup_within_7d, allowed_amount, paid_amount,
       readmitted_30d
FROM claims
"""

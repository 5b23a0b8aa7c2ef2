"""Scoring requests: parsing logged bodies, validating records, scoring.

A ``predict`` body is one JSON object of the 13 scoring fields; a
``predict_batch`` body is ``{"records": [...]}`` with 1 to 500 of them.
Every field is read as JSON text, so ``68``, ``68.0`` and ``"68"`` all
arrive as text and are judged by the same rules.  Validation runs on the
records array of each request with higher-order functions, so deciding
whether a whole request is accepted needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.levels import CATEGORICAL_LEVELS, FEATURE_COLUMNS

MAX_BATCH = 500

# Inclusive bounds of the numeric scoring fields; None means unbounded.
INTEGER_BOUNDS = {
    "age": (18, 100),
    "chronic_conditions_count": (0, 15),
    "length_of_stay": (1, 60),
    "prior_ed_visits_6m": (0, 30),
    "followup_within_7d": (0, 1),
}
NUMBER_BOUNDS = {
    "risk_score_baseline": (0, 1),
    "medication_adherence": (0, 1),
    "allowed_amount": (0, None),
    "paid_amount": (0, None),
}

_RECORD = T.StructType([T.StructField(c, T.StringType()) for c in FEATURE_COLUMNS])
_CORRUPT = "_corrupt_record"


def _alone(body: T.StructType) -> T.StructType:
    """A list that must hold the body and nothing else: text after the body's end then fails to parse."""
    return T.StructType([T.StructField("bodies", T.ArrayType(body)), T.StructField(_CORRUPT, T.StringType())])


_SINGLE, _BATCH = _alone(_RECORD), _alone(T.StructType([T.StructField("records", T.ArrayType(_RECORD))]))
_JSON_OPTS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
              "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _number(text: Column) -> Column:
    d = F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))
    return F.when(~F.isnan(d), d)


def field_error(record: Column, field: str) -> Column:
    """True when the record's field is missing, null, of the wrong kind or out of range."""
    text = record[field]
    if field in CATEGORICAL_LEVELS:
        return ~F.coalesce(text.isin(*CATEGORICAL_LEVELS[field]), F.lit(False))
    lo, hi = INTEGER_BOUNDS.get(field) or NUMBER_BOUNDS[field]
    x = _number(text)
    ok = x.isNotNull()
    if field in INTEGER_BOUNDS:
        ok = ok & (x == F.floor(x))
    if lo is not None:
        ok = ok & (x >= lo)
    if hi is not None:
        ok = ok & (x <= hi)
    return ~F.coalesce(ok, F.lit(False))


def record_errors(record: Column) -> Column:
    """Names of the invalid fields of one record, in feature order."""
    return F.array_compact(F.array(*[F.when(field_error(record, f), F.lit(f)) for f in FEATURE_COLUMNS]))


def parse_requests(requests: DataFrame) -> DataFrame:
    """Adds ``records`` (array of text records) and ``request_error`` (null when the shape is right).

    ``request_error`` is malformed_body (not JSON, not one object for
    predict, no records list for predict_batch, unknown route), empty_batch
    or batch_too_large.  Each body is parsed once, by the parser of its route.
    """
    route, body = F.col("route"), F.col("body")
    # JSON allows white space around the document; anything else around the object is an error.
    stripped = F.btrim(body, F.lit(" \t\r\n"))
    body_is_object = stripped.startswith("{") & stripped.endswith("}")
    wrapped = F.concat(F.lit('{"bodies":['), body, F.lit("]}"))
    parsed = requests.withColumns({
        "_single": F.when(route == "predict", F.from_json(wrapped, _SINGLE, _JSON_OPTS)),
        "_batch": F.when(route == "predict_batch", F.from_json(wrapped, _BATCH, _JSON_OPTS)),
        "_object": body_is_object,
    })
    single, batch = F.get("_single.bodies", F.lit(0)), F.get("_batch.bodies", F.lit(0))
    sole = lambda parse: F.col("_object") & F.col(f"{parse}.{_CORRUPT}").isNull() & (F.size(f"{parse}.bodies") == 1)
    single_ok = sole("_single") & single.isNotNull()
    # Every element of the records list must be an object; other values fail the parse, null is checked here.
    batch_ok = (sole("_batch") & batch.isNotNull() & batch["records"].isNotNull()
                & F.forall(batch["records"], lambda r: r.isNotNull()))
    single_record = F.array(F.struct(*[single[c].alias(c) for c in FEATURE_COLUMNS]))
    records = F.when(single_ok, single_record).when(batch_ok, batch["records"])
    parsed = parsed.withColumn("records", records).drop("_single", "_batch", "_object")
    n = F.size("records")
    error = (F.when(F.col("records").isNull(), "malformed_body")
             .when(n == 0, "empty_batch")
             .when(n > MAX_BATCH, "batch_too_large"))
    return parsed.withColumn("request_error", error)


def explode_present(df: DataFrame, array_col: str, pos: str, value: str) -> DataFrame:
    """One row per element of ``array_col`` (none for a null or empty array), with its position.

    Written as an outer explode followed by dropping the padding rows: a
    plain explode makes Spark add a ``size > 0`` filter below it, which would
    evaluate the whole array expression (here: JSON parsing) a second time.
    """
    others = [c for c in df.columns if c != array_col]
    out = df.select(*others, F.posexplode_outer(array_col).alias(pos, value))
    return out.where(F.col(pos).isNotNull())


def validate_requests(parsed: DataFrame) -> DataFrame:
    """Adds ``record_errors`` (per record) and ``accepted`` (shape right and every record valid)."""
    errors = F.transform("records", record_errors)
    out = parsed.withColumn("record_errors", F.when(F.col("request_error").isNull(), errors))
    accepted = F.col("request_error").isNull() & F.forall("record_errors", lambda e: F.size(e) == 0)
    return out.withColumn("accepted", F.coalesce(accepted, F.lit(False)))


def request_validation(validated: DataFrame) -> DataFrame:
    """One row per record of a well-shaped request: request_id, record_index, valid, errors."""
    # record_errors is null for badly shaped requests, so they give no rows.
    return explode_present(validated, "record_errors", "record_index", "errors").select(
        "request_id", F.col("record_index").cast("int"), (F.size("errors") == 0).alias("valid"), "errors")


def rejection_reasons(validated: DataFrame) -> DataFrame:
    """Rejected requests: request_id, reason (request-level reason or invalid_records), fields."""
    bad_fields = F.array_sort(F.array_distinct(F.flatten("record_errors")))
    entry = F.struct(
        F.coalesce(F.col("request_error"), F.lit("invalid_records")).alias("reason"),
        F.coalesce(bad_fields, F.array().cast("array<string>")).alias("fields"),
    )
    # A one-element array for rejected requests and none for accepted ones: no filter
    # is pushed below the parse, so each body is parsed once.
    rejected = validated.select("request_id", F.when(~F.col("accepted"), F.array(entry)).alias("_r"))
    return explode_present(rejected, "_r", "_i", "r").select("request_id", "r.reason", "r.fields")


def request_rejection_summary(validated: DataFrame) -> DataFrame:
    """Per reason: distinct requests and records that carry it.

    Request-level reasons count requests with no records; each field reason
    counts records whose errors include that field.
    """
    # Per request: its request-level reason (no records), or one entry per record error.
    reasons = F.when(
        F.col("request_error").isNotNull(),
        F.array(F.struct(F.col("request_error").alias("reason"), F.lit(0).alias("n"))),
    ).otherwise(F.transform(
        F.flatten("record_errors"), lambda field: F.struct(field.alias("reason"), F.lit(1).alias("n"))))
    per_request = (explode_present(validated.select("request_id", reasons.alias("_r")), "_r", "_i", "r")
                   .groupBy("r.reason", "request_id").agg(F.sum("r.n").alias("_n")))
    return (per_request.groupBy("reason")
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("_n").cast("bigint").alias("records"))
            .orderBy("reason"))


def accepted_records(validated: DataFrame) -> DataFrame:
    """Records of accepted requests, typed for the model: request_id, record_index and 13 features."""
    accepted = validated.select("request_id", F.when(F.col("accepted"), F.col("records")).alias("_records"))
    exploded = explode_present(accepted, "_records", "record_index", "r")
    cols = []
    for c in FEATURE_COLUMNS:
        if c in INTEGER_BOUNDS:
            cols.append(_number(F.col("r")[c]).cast("int").alias(c))
        elif c in NUMBER_BOUNDS:
            cols.append(_number(F.col("r")[c]).alias(c))
        else:
            cols.append(F.col("r")[c].alias(c))
    return exploded.select("request_id", F.col("record_index").cast("int"), *cols)


def score_request_volume(validated: DataFrame) -> DataFrame:
    """Per hour of arrival (UTC) and route: requests, records of well-shaped requests, rejected requests."""
    return (validated.groupBy(F.date_trunc("hour", "received_at").alias("hour"), "route")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.sum(F.when(F.col("request_error").isNull(), F.size("records")).otherwise(0)).cast("bigint")
                 .alias("records"),
                 F.count_if(~F.col("accepted")).alias("rejected"))
            .orderBy("hour", "route"))

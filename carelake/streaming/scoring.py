"""Scoring requests as they arrive in the request log.

A request delivered twice is dropped by a streaming de-duplication on
request_id, whose state holds the ids seen, so no request is dropped for
lateness.  The model is loaded once when the stream starts; each batch writes
its predictions and its quarantined requests to its own ``batch_id`` folder.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from carelake.operators import model as M
from carelake.operators import scoring
from carelake.plans.scoring import SCORED_COLUMNS, score_validated
from carelake.sources.schemas import SCORE_REQUESTS_SCHEMA
from carelake.streaming.common import all_batches, file_stream, run_until_caught_up, state_folder, write_batch


def streaming_risk_scoring(spark: SparkSession, source: str, pattern: str | None, model: PipelineModel | str,
                           work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score every request file in folder ``source`` (names matching ``pattern``); return all predictions written so far."""
    model = M.load_model(model) if isinstance(model, str) else model
    work_dir = state_folder(spark, source, pattern, work_dir)
    predictions, quarantine = f"{work_dir}/predictions", f"{work_dir}/quarantine"
    stream = file_stream(spark, source, SCORE_REQUESTS_SCHEMA, max_files_per_trigger, pattern).dropDuplicates(["request_id"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        validated = scoring.validate_requests(scoring.parse_requests(batch)).persist()
        try:
            write_batch(scoring.rejection_reasons(validated), quarantine, batch_id)
            write_batch(score_validated(model, validated), predictions, batch_id)
        finally:
            validated.unpersist()

    run_until_caught_up(stream.writeStream.foreachBatch(apply), f"{work_dir}/checkpoint")
    out = all_batches(spark, predictions)
    if out is None:
        return spark.createDataFrame([], "request_id bigint, record_index int, risk_probability double, "
                                         "risk_bucket string, model_version string")
    return out.select(*SCORED_COLUMNS)

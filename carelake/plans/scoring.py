"""Request-log jobs: validation, rejection summary and batch scoring."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from carelake.operators import model as M
from carelake.operators import scoring
from carelake.plans.model import model_path
from carelake.plans.workspace import workspace
from carelake.sources.files import read_table, write_table
from carelake.sources.tables import load_score_requests

SCORED_COLUMNS = ("request_id", "record_index", "risk_probability", "risk_bucket", "model_version")


def validated_requests(requests: DataFrame) -> DataFrame:
    """Each distinct request (copies share a request_id) parsed and validated."""
    return scoring.validate_requests(scoring.parse_requests(requests.dropDuplicates(["request_id"])))


def score_validated(model, validated: DataFrame) -> DataFrame:
    """Predictions for every record of the accepted requests."""
    records = scoring.accepted_records(validated)
    return M.score(model, records, keep=["request_id", "record_index"]).select(*SCORED_COLUMNS)


def batch_score_requests(requests: DataFrame, model: PipelineModel | str, predictions_path: str,
                         quarantine_path: str, on_invalid: str = "quarantine", validated_path: str | None = None) -> DataFrame:
    """Validate logged requests, quarantine rejected ones, score the rest, write predictions.

    The model is loaded once; a missing model is an error naming its path.
    With ``on_invalid="fail"`` any rejected request stops the job after the
    quarantine table is written and before any prediction is written.  With
    ``validated_path`` the validated requests are stored there, so that bodies
    are parsed once for both tables.
    """
    if on_invalid not in ("quarantine", "fail"):
        raise ValueError("on_invalid must be 'quarantine' or 'fail'")
    model = M.load_model(model) if isinstance(model, str) else model
    validated = validated_requests(requests)
    if validated_path:
        write_table(validated, validated_path)
        validated = read_table(requests.sparkSession, validated_path)
    write_table(scoring.rejection_reasons(validated), quarantine_path)
    if on_invalid == "fail":
        rejected = read_table(requests.sparkSession, quarantine_path).count()
        if rejected:
            raise ValueError(f"{rejected} requests were rejected; see {quarantine_path}")
    write_table(score_validated(model, validated), predictions_path)
    return read_table(requests.sparkSession, predictions_path)


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.request_validation(validated_requests(load_score_requests(spark, data_dir)))


def request_rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.request_rejection_summary(validated_requests(load_score_requests(spark, data_dir)))


def batch_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the logged requests with the saved model; a missing one is an error naming its path."""
    return batch_score_requests(
        load_score_requests(spark, data_dir),
        model_path(spark, data_dir),
        workspace(spark, data_dir, "scoring", "batch_predictions"),
        workspace(spark, data_dir, "scoring", "batch_quarantine"),
        validated_path=workspace(spark, data_dir, "scoring", "batch_validated"),
    )


def score_request_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score_request_volume(validated_requests(load_score_requests(spark, data_dir)))

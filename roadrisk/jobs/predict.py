"""Score tables with a saved severity model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.ml.store import load_model
from roadrisk.operators.cleaning import filter_scorable_accidents, with_time_parts
from roadrisk.operators.requests import parse_requests
from roadrisk.sources.accidents import assign_unique_accident_ids
from roadrisk.sources.versions import VersionedFolder


def score_accidents(accidents: DataFrame, models_path: str) -> DataFrame:
    """Predict the severity of every accident that has a timestamp and a location."""
    model = load_model(accidents.sparkSession, models_path)
    scored = model.score(with_time_parts(filter_scorable_accidents(accidents))).select(
        "accident_id",
        "severity",
        F.lit(model.kind.value).alias("model_kind"),
        "predicted_severity",
        "probabilities",
    )
    return assign_unique_accident_ids(scored)


def serve_predictions(requests: DataFrame, models_path: str, output: str) -> DataFrame:
    """Write one JSON line per request to ``output`` and return the responses.

    Each response contains either the prediction and an ``input_summary`` of the request, or an ``error``.
    Requests have no month field, so it is derived from ``received_at``.
    """
    spark = requests.sparkSession
    model = load_model(spark, models_path)
    input_summary = F.struct(
        F.array("latitude", "longitude").alias("location"),
        "hour",
        "day_of_week",
        F.col("weather_condition").alias("weather"),
        F.col("sunrise_sunset").alias("time_of_day"),
    )
    is_valid = F.col("status") == "ok"
    # Score rejected requests too and null out their results, to avoid parsing twice.
    responses = model.score(
        parse_requests(requests).withColumn("month", F.month("received_at"))
    ).select(
        "request_id",
        "status",
        F.when(is_valid, F.col("predicted_severity")).alias("predicted_severity"),
        F.when(is_valid, F.col("probabilities")).alias("probabilities"),
        F.when(is_valid, input_summary).alias("input_summary"),
        "error",
    )
    with VersionedFolder(spark, output).new_version() as folder:
        responses.write.mode("append").json(folder)
    return spark.read.schema(responses.schema).json(folder)

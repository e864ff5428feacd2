"""Scoring, alerting and feed views for live severity predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.severity import alert_level
from roadrisk.functions.text import null_if_empty
from roadrisk.ml.model import SeverityModel
from roadrisk.operators import messages
from roadrisk.operators.columns import records
from roadrisk.operators.events import is_scorable, with_month
from roadrisk.schemas import SEVERITY_NAMES

UNSCORABLE_REASON = "the event lacks a valid time or place"


def score_messages(event_messages: DataFrame, model: SeverityModel) -> DataFrame:
    """Emit a prediction and any alert for each valid event, and route the rest to the dead-letter topic.

    Predictions have no message key. Dead letters contain the original payload, keyed by the failure reason.
    """
    events = with_month(messages.decode_events(event_messages))
    reason = F.coalesce("reason", F.when(~is_scorable(), UNSCORABLE_REASON))
    is_valid = F.col("reason").isNull()
    has_alert = F.col("alert_level").isNotNull()
    scored = model.score(events.withColumn("reason", reason)).withColumns(
        {
            "time_of_day": F.col("sunrise_sunset"),
            "alert_level": F.when(is_valid, alert_level(F.col("predicted_severity"))),
        }
    )
    prediction = messages.encode(messages.PREDICTION_FIELDS)
    alert = messages.encode([*messages.PREDICTION_FIELDS, "alert_level"])
    return messages.route_messages(
        scored,
        (
            F.when(is_valid, messages.PREDICTIONS_TOPIC),
            None,
            F.when(is_valid, prediction),
        ),
        (
            F.when(has_alert, messages.SEVERITY_ALERTS_TOPIC),
            None,
            F.when(has_alert, alert),
        ),
        (F.when(~is_valid, messages.DEAD_LETTER_TOPIC), F.col("reason"), F.col("raw")),
    )


def severity_alerts(predictions: DataFrame) -> DataFrame:
    """Return the predictions with severity 3 or 4, adding their ``alert_level``."""
    return predictions.withColumn(
        "alert_level", alert_level(F.col("predicted_severity"))
    ).where(F.col("alert_level").isNotNull())


def filter_feed(predictions: DataFrame, state: str | None = None) -> DataFrame:
    """Filter predictions by ``state``, if given, and populate non-null ``place`` and ``street`` columns."""
    if state is not None:
        predictions = predictions.where(F.col("state") == state)
    place = F.coalesce(
        null_if_empty(F.col("city")),
        null_if_empty(F.col("neighborhood")),
        F.lit("Unknown"),
    )
    return predictions.withColumns(
        {"place": place, "street": F.coalesce("street", F.lit(""))}
    )


def severity_counts(predictions: DataFrame) -> DataFrame:
    """Count predictions per severity level, always returning all four levels."""
    level_counts = [
        {
            "severity": level,
            "severity_name": name,
            "predictions": F.count_if(F.col("predicted_severity") == level),
        }
        for level, name in SEVERITY_NAMES.items()
    ]
    return predictions.agg(records(level_counts))

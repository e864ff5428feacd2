"""DuckDB SQL equivalents of the plans in :mod:`roadrisk.plans.models` that need no trained model."""

COMBINE_CLASS_SCORES = """
WITH scores AS (
    SELECT accident_id, list(score ORDER BY class_index) AS s,
        first(class_index + 1 ORDER BY score DESC, class_index) AS predicted_severity
    FROM (SELECT DISTINCT accident_id, class_index, probability[2] AS score FROM class_scores)
    WHERE class_index BETWEEN 0 AND 3 AND isfinite(score)
    GROUP BY accident_id HAVING count(*) = 4)
SELECT accident_id, severity,
    if(whole = 0, 0.25, s[1] / whole) AS probability_1, if(whole = 0, 0.25, s[2] / whole) AS probability_2,
    if(whole = 0, 0.25, s[3] / whole) AS probability_3, if(whole = 0, 0.25, s[4] / whole) AS probability_4,
    predicted_severity
FROM (SELECT *, s[1] + s[2] + s[3] + s[4] AS whole FROM scores) JOIN accidents USING (accident_id)
"""

_LABELLED_PREDICTIONS = (
    f"(SELECT * FROM ({COMBINE_CLASS_SCORES}) WHERE severity BETWEEN 1 AND 4)"
)

CONFUSION_MATRIX = f"SELECT severity, predicted_severity, count(*) AS accidents FROM {_LABELLED_PREDICTIONS} GROUP BY ALL"

PREDICTION_DISTRIBUTION = f"""
SELECT predicted_severity, count(*) AS accidents, count(*) / sum(count(*)) OVER () AS share
FROM {_LABELLED_PREDICTIONS} GROUP BY predicted_severity
"""

PER_CLASS_METRICS = f"""
WITH rated AS {_LABELLED_PREDICTIONS}
SELECT *, if(predicted = 0, 0, correct / predicted) AS "precision", if(actual = 0, 0, correct / actual) AS recall
FROM (
    SELECT level AS severity,
        (SELECT count(*) FROM rated WHERE rated.severity = level) AS actual,
        (SELECT count(*) FROM rated WHERE predicted_severity = level) AS predicted,
        (SELECT count(*) FROM rated WHERE rated.severity = level AND predicted_severity = level) AS correct
    FROM unnest([1, 2, 3, 4]) t(level))
"""

EVALUATION_METRICS = f"""
SELECT sum(actual)::BIGINT AS accidents, sum(correct) / nullif(sum(actual), 0) AS accuracy,
    sum("precision" * actual) / nullif(sum(actual), 0) AS weighted_precision,
    sum(recall * actual) / nullif(sum(actual), 0) AS weighted_recall,
    sum(if(correct = 0, 0, 2 * "precision" * recall / ("precision" + recall)) * actual) / nullif(sum(actual), 0)
        AS weighted_f1
FROM ({PER_CLASS_METRICS})
"""

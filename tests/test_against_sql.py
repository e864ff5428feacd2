"""Check each SQL-expressible query against its reference SQL on typical, edge-case and empty tables."""

import pytest

from roadrisk.plans import (
    collisions,
    collisions_sql,
    dashboard,
    dashboard_sql,
    live,
    live_sql,
    models,
    models_sql,
    preparation,
    preparation_sql,
    weather,
    weather_sql,
)
from tests.support import assert_same_rows, run_sql

REFERENCE_SQL = {
    dashboard.dashboard_snapshot: dashboard_sql.DASHBOARD_SNAPSHOT,
    dashboard.date_range_presets: dashboard_sql.DATE_RANGE_PRESETS,
    dashboard.accidents_in_date_range: dashboard_sql.ACCIDENTS_IN_DATE_RANGE,
    dashboard.accident_summary: dashboard_sql.ACCIDENT_SUMMARY,
    dashboard.severity_distribution: dashboard_sql.SEVERITY_DISTRIBUTION,
    dashboard.time_profile: dashboard_sql.TIME_PROFILE,
    dashboard.dashboard_headlines: dashboard_sql.DASHBOARD_HEADLINES,
    dashboard.road_feature_stats: dashboard_sql.ROAD_FEATURE_STATS,
    dashboard.road_feature_impact: dashboard_sql.ROAD_FEATURE_IMPACT,
    dashboard.state_risk_ranking: dashboard_sql.STATE_RISK_RANKING,
    dashboard.state_stats: dashboard_sql.STATE_STATS,
    dashboard.state_severity_breakdown: dashboard_sql.STATE_SEVERITY_BREAKDOWN,
    dashboard.state_map_intensity: dashboard_sql.STATE_MAP_INTENSITY,
    dashboard.top_city_per_state: dashboard_sql.TOP_CITY_PER_STATE,
    dashboard.top_weather_conditions: dashboard_sql.TOP_WEATHER_CONDITIONS,
    dashboard.severity_by_weather: dashboard_sql.SEVERITY_BY_WEATHER,
    dashboard.weather_headlines: dashboard_sql.WEATHER_HEADLINES,
    dashboard.temperature_stats: dashboard_sql.TEMPERATURE_STATS,
    preparation.accident_table_profile: preparation_sql.ACCIDENT_TABLE_PROFILE,
    preparation.clean_accidents: preparation_sql.CLEAN_ACCIDENTS,
    preparation.cleaning_audit: preparation_sql.CLEANING_AUDIT,
    preparation.accident_features: preparation_sql.ACCIDENT_FEATURES,
    preparation.class_weights: preparation_sql.CLASS_WEIGHTS,
    preparation.one_vs_rest_labels: preparation_sql.ONE_VS_REST_LABELS,
    preparation.category_index: preparation_sql.CATEGORY_INDEX,
    preparation.feature_vectors: preparation_sql.FEATURE_VECTORS,
    preparation.request_defaults: preparation_sql.REQUEST_FIELDS,
    models.combine_class_scores: models_sql.COMBINE_CLASS_SCORES,
    models.evaluation_metrics: models_sql.EVALUATION_METRICS,
    models.confusion_matrix: models_sql.CONFUSION_MATRIX,
    models.prediction_distribution: models_sql.PREDICTION_DISTRIBUTION,
    models.per_class_metrics: models_sql.PER_CLASS_METRICS,
    collisions.newest_collision_records: collisions_sql.NEWEST_COLLISION_RECORDS,
    collisions.normalize_collision_records: collisions_sql.NORMALIZE_COLLISION_RECORDS,
    collisions.collision_upsert_audit: collisions_sql.COLLISION_UPSERT_AUDIT,
    collisions.ingest_collisions: collisions_sql.MERGED_COLLISIONS,
    collisions.reload_collisions: collisions_sql.RELOAD_COLLISIONS,
    collisions.collision_upsert_stream: collisions_sql.MERGED_COLLISIONS,
    collisions.collision_store_stats: collisions_sql.COLLISION_STORE_STATS,
    collisions.borough_counts: collisions_sql.BOROUGH_COUNTS,
    collisions.collision_times_and_scores: collisions_sql.COLLISION_TIMES_AND_SCORES,
    collisions.collision_overview: collisions_sql.COLLISION_OVERVIEW,
    collisions.collision_factor_report: collisions_sql.COLLISION_FACTOR_REPORT,
    collisions.factor_instances: collisions_sql.FACTOR_INSTANCES,
    collisions.factor_frequency: collisions_sql.FACTOR_FREQUENCY,
    collisions.factor_severity: collisions_sql.FACTOR_SEVERITY,
    collisions.factors_by_mean_severity: collisions_sql.FACTORS_BY_MEAN_SEVERITY,
    collisions.factors_by_casualties: collisions_sql.FACTORS_BY_CASUALTIES,
    collisions.most_dangerous_factors: collisions_sql.MOST_DANGEROUS_FACTORS,
    collisions.factors_by_borough: collisions_sql.FACTORS_BY_BOROUGH,
    collisions.factors_by_year: collisions_sql.FACTORS_BY_YEAR,
    collisions.factors_by_hour: collisions_sql.FACTORS_BY_HOUR,
    collisions.multi_factor_histogram: collisions_sql.MULTI_FACTOR_HISTOGRAM,
    weather.parse_weather_observations: weather_sql.PARSE_WEATHER_OBSERVATIONS,
    weather.classify_weather_conditions: weather_sql.CLASSIFY_WEATHER_CONDITIONS,
    weather.weather_for_reports: weather_sql.WEATHER_FOR_REPORTS,
    weather.last_known_weather_for_reports: weather_sql.LAST_KNOWN_WEATHER_FOR_REPORTS,
    weather.weather_cache_calls: weather_sql.WEATHER_CACHE_CALLS,
    live.stamp_reports: live_sql.STAMP_REPORTS,
    live.publish_city_events: live_sql.PUBLISH_CITY_EVENTS,
    live.event_feature_stream: live_sql.EVENT_FEATURE_STREAM,
    live.serving_feature_skew: live_sql.SERVING_FEATURE_SKEW,
    live.switch_state_subscription: live_sql.SWITCH_STATE_SUBSCRIPTION,
    live.topic_counts: live_sql.TOPIC_COUNTS,
    live.weather_alert_stream: live_sql.WEATHER_ALERT_STREAM,
    live.severity_alert_stream: live_sql.SEVERITY_ALERT_STREAM,
    live.state_prediction_stream: live_sql.STATE_PREDICTION_STREAM,
    live.live_prediction_feed: live_sql.LIVE_PREDICTION_FEED,
    live.live_severity_counts: live_sql.LIVE_SEVERITY_COUNTS,
    live.latest_severity_alerts: live_sql.LATEST_SEVERITY_ALERTS,
    live.recent_predictions_by_state: live_sql.RECENT_PREDICTIONS_BY_STATE,
}


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, tables):
    input_dir = request.getfixturevalue(tables)
    assert_same_rows(query(spark, input_dir), run_sql(input_dir, REFERENCE_SQL[query]))

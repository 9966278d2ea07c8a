"""Every analysis with reference SQL matches DuckDB on the sf0.01 and the odd tables."""

from __future__ import annotations

import pytest

from oracle import assert_same
from zonedemand.plans import demand, dispatch, drift, messages, monitoring, planning, scoring, serving, sinks, trend

CASES = {
    "gold_features": (demand.gold_features, demand.GOLD_FEATURES_SQL),
    "demand_cells": (demand.demand_cells, demand.DEMAND_CELLS_SQL),
    "demand_counts": (demand.demand_counts, demand.DEMAND_COUNTS_SQL),
    "zone_thresholds": (demand.zone_thresholds, demand.ZONE_THRESHOLDS_SQL),
    "label_distribution": (demand.label_distribution, demand.LABEL_DISTRIBUTION_SQL),
    "stage_row_counts": (demand.stage_row_counts, demand.STAGE_ROW_COUNTS_SQL),
    "preview_features": (demand.preview_features, demand.PREVIEW_FEATURES_SQL),
    "filter_valid_trips": (demand.filter_valid_trips, demand.FILTER_VALID_TRIPS_SQL),
    "trip_quality_report": (demand.trip_quality_report, demand.TRIP_QUALITY_REPORT_SQL),
    "zone_demand_summary": (demand.zone_demand_summary, demand.ZONE_DEMAND_SUMMARY_SQL),
    "training_table": (demand.training_table, demand.TRAINING_TABLE_SQL),
    "citywide_high_share": (demand.citywide_high_share, demand.CITYWIDE_HIGH_SHARE_SQL),
    "zone_trend": (trend.zone_trend, trend.ZONE_TREND_SQL),
    "shifting_zones": (trend.shifting_zones, trend.SHIFTING_ZONES_SQL),
    "service_health": (monitoring.service_health, monitoring.SERVICE_HEALTH_SQL),
    "counter_rate": (monitoring.counter_rate, monitoring.COUNTER_RATE_SQL),
    "gauge_series": (monitoring.gauge_series, monitoring.GAUGE_SERIES_SQL),
    "service_availability": (monitoring.service_availability, monitoring.SERVICE_AVAILABILITY_SQL),
    "counter_resets": (monitoring.counter_resets, monitoring.COUNTER_RESETS_SQL),
    "request_log_summary": (monitoring.request_log_summary, monitoring.REQUEST_LOG_SUMMARY_SQL),
    "repeated_messages": (messages.repeated_messages, messages.REPEATED_MESSAGES_SQL),
    "validate_requests": (scoring.validate_requests, scoring.VALIDATE_REQUESTS_SQL),
    "linear_probability": (scoring.linear_probability, scoring.LINEAR_PROBABILITY_SQL),
    "weekday_names": (scoring.weekday_names, scoring.WEEKDAY_NAMES_SQL),
    "validate_models": (scoring.validate_models, scoring.VALIDATE_MODELS_SQL),
    "score_with_latest_model": (scoring.score_with_latest_model, scoring.SCORE_WITH_LATEST_MODEL_SQL),
    "request_outcome_summary": (scoring.request_outcome_summary, scoring.REQUEST_OUTCOME_SUMMARY_SQL),
    "model_summary": (scoring.model_summary, scoring.MODEL_SUMMARY_SQL),
    "model_drift": (drift.model_drift, drift.MODEL_DRIFT_SQL),
    "tune_thresholds": (serving.tune_thresholds, serving.TUNE_THRESHOLDS_SQL),
    "driver_balance": (dispatch.driver_balance, dispatch.DRIVER_BALANCE_SQL),
    "driver_moves": (dispatch.driver_moves, dispatch.DRIVER_MOVES_SQL),
    "profile_trips": (dispatch.profile_trips, dispatch.PROFILE_TRIPS_SQL),
    "best_paying_zones": (dispatch.best_paying_zones, dispatch.BEST_PAYING_ZONES_SQL),
    "forecast_next_week": (planning.forecast_next_week, planning.FORECAST_NEXT_WEEK_SQL),
    "review_served_answers": (serving.review_served_answers, serving.REVIEW_SERVED_ANSWERS_SQL),
    "land_bronze": (sinks.land_bronze, sinks.LAND_BRONZE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, sf001, name):
    plan, sql = CASES[name]
    assert_same(plan(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_on_odd_rows(spark, odd, name):
    plan, sql = CASES[name]
    assert_same(plan(spark, odd), odd, sql)

"""Monitoring analyses over the metric-sample and request-log tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonedemand.operators import monitoring
from zonedemand.plans.tables import load


def service_health(spark: SparkSession, tables_dir: str, step_seconds: int = 60) -> DataFrame:
    """Up or down per instance and step."""
    return monitoring.service_health(load(spark, tables_dir, "metric_samples"), step_seconds)


def counter_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU-seconds per second over the trailing minute, per sample."""
    return monitoring.counter_rate(load(spark, tables_dir, "metric_samples"))


def gauge_series(spark: SparkSession, tables_dir: str, start=None, end=None, step_seconds: int = 60) -> DataFrame:
    """Resident memory per instance and step."""
    return monitoring.gauge_series(load(spark, tables_dir, "metric_samples"), step_seconds=step_seconds,
                                   start=start, end=end)


def service_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of up samples per instance."""
    return monitoring.service_availability(load(spark, tables_dir, "metric_samples"))


def counter_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process restarts per instance."""
    return monitoring.counter_resets(load(spark, tables_dir, "metric_samples"))


def request_log_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load-test run summary."""
    return monitoring.request_log_summary(load(spark, tables_dir, "request_log"))


def latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load-test run latency percentiles."""
    return monitoring.latency_percentiles(load(spark, tables_dir, "request_log"))


# Reference SQL (DuckDB, over views named after the tables) for the monitoring panels.

def _clean_samples_sql(metric: str) -> str:
    return (f"SELECT DISTINCT job, instance, sample_ts, value FROM metric_samples "
            f"WHERE metric = '{metric}' AND (isfinite(value) OR isinf(value))")


_LATEST_PER_MINUTE_SQL = """
SELECT job, instance, make_timestamp(CAST(floor(epoch_us(sample_ts) / 60000000) AS BIGINT) * 60000000) AS window_start,
       max({{'t': sample_ts, 'v': value}}).v AS {name}
FROM ({clean}) GROUP BY ALL"""

SERVICE_HEALTH_SQL = _LATEST_PER_MINUTE_SQL.format(name="up", clean=_clean_samples_sql("up"))

GAUGE_SERIES_SQL = _LATEST_PER_MINUTE_SQL.format(
    name="memory_bytes", clean=_clean_samples_sql("process_resident_memory_bytes"))

SERVICE_AVAILABILITY_SQL = """
SELECT job, instance, CAST(sample_ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS samples,
       CAST(count(*) FILTER (WHERE value = 1) AS BIGINT) AS up_samples,
       count(*) FILTER (WHERE value = 1) / count(*) AS availability
FROM (""" + _clean_samples_sql("up") + """) GROUP BY ALL"""

_CPU_DELTAS_SQL = """
WITH d AS (
    SELECT *, lag(value) OVER w AS prev_value, lag(sample_ts) OVER w AS prev_ts
    FROM (""" + _clean_samples_sql("process_cpu_seconds_total") + """)
    WINDOW w AS (PARTITION BY job, instance ORDER BY sample_ts)
)"""

COUNTER_RESETS_SQL = _CPU_DELTAS_SQL + """
SELECT job, instance, CAST(count(*) AS BIGINT) AS samples,
       CAST(count(*) FILTER (WHERE value < prev_value) AS BIGINT) AS resets,
       min(sample_ts) AS first_ts, max(sample_ts) AS last_ts
FROM d GROUP BY job, instance"""

COUNTER_RATE_SQL = _CPU_DELTAS_SQL + """,
e AS (
    SELECT *, CASE WHEN prev_value IS NULL THEN NULL WHEN value < prev_value THEN value
                   ELSE value - prev_value END AS delta,
           (epoch_us(sample_ts) - epoch_us(prev_ts)) / 1000000.0 AS elapsed
    FROM d
)
SELECT job, instance, sample_ts,
       CASE WHEN sum(elapsed) OVER r > 0 THEN sum(delta) OVER r / sum(elapsed) OVER r END AS rate
FROM e
WINDOW r AS (PARTITION BY job, instance ORDER BY sample_ts
             RANGE BETWEEN INTERVAL 59999999 MICROSECONDS PRECEDING AND CURRENT ROW)"""

REQUEST_LOG_SUMMARY_SQL = """
WITH r AS (
    SELECT run_id, CAST(count(*) AS BIGINT) AS calls, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS successes,
           (max(epoch_us(started_at) + latency_s * 1000000.0) - min(epoch_us(started_at))) / 1000000.0 AS span,
           avg(latency_s) AS avg_latency_s, max(latency_s) AS max_latency_s,
           arg_min(response_text, {'s': started_at, 'c': call_id}) FILTER (WHERE NOT ok) AS failure_text
    FROM request_log GROUP BY run_id
)
SELECT run_id, calls, successes, calls - successes AS failures,
       CASE WHEN span > 0 THEN calls / span END AS throughput, avg_latency_s, max_latency_s,
       left(failure_text, 120) AS sample_failure
FROM r"""

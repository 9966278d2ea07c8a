"""Service monitoring: metric samples and load-test request logs.

Metric samples are ``(job, instance, metric, sample_ts, value)`` rows scraped every few
seconds. Series-order work (deltas, resets, trailing-minute rates) is partitioned by
series *and* time bucket, with the few rows a bucket needs from earlier buckets
carried in, so no task ever holds a whole series however long it runs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonedemand.functions import epoch_micros

SERIES = ("job", "instance")
MICROS = 1_000_000


def clean_samples(samples: DataFrame, metric: str) -> DataFrame:
    """One metric's samples: exact repeats once, NaN staleness markers dropped."""
    return (
        samples.where((F.col("metric") == metric) & ~F.isnan(F.col("value")))
        .select("job", "instance", "sample_ts", "value")
        .dropDuplicates(["job", "instance", "sample_ts", "value"])
    )


def _window_start(ts: Column, step_seconds: int) -> Column:
    return F.window(ts, f"{int(step_seconds)} seconds").start


def latest_per_step(samples: DataFrame, step_seconds: int = 60, value_name: str = "value") -> DataFrame:
    """Per series and step window: the value of the window's latest sample.

    Windows are ``[k x step, (k + 1) x step)`` from 1970-01-01 on the wall clock; when
    values share the latest time the larger wins (``max`` of a (time, value) struct).
    """
    latest = F.max(F.struct(F.col("sample_ts"), F.col("value")))
    return (
        samples.groupBy(*SERIES, _window_start(F.col("sample_ts"), step_seconds).alias("window_start"))
        .agg(latest.alias("latest"))
        .select(*SERIES, "window_start", F.col("latest.value").alias(value_name))
    )


def service_health(samples: DataFrame, step_seconds: int = 60) -> DataFrame:
    """Whether each instance was up, per step."""
    return latest_per_step(clean_samples(samples, "up"), step_seconds, "up")


def gauge_series(samples: DataFrame, metric: str = "process_resident_memory_bytes", step_seconds: int = 60,
                 start: _dt.datetime | None = None, end: _dt.datetime | None = None,
                 value_name: str = "memory_bytes") -> DataFrame:
    """A gauge's latest value per step over ``[start, end)`` (default: all samples)."""
    s = clean_samples(samples, metric)
    if start is not None:
        s = s.where(F.col("sample_ts") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        s = s.where(F.col("sample_ts") < F.lit(end).cast("timestamp_ntz"))
    return latest_per_step(s, step_seconds, value_name)


def service_availability(samples: DataFrame) -> DataFrame:
    """Per instance and calendar day: health samples, those reporting up, and the share."""
    s = clean_samples(samples, "up")
    return s.groupBy(*SERIES, F.to_date("sample_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("value") == 1.0).alias("up_samples"),
    ).withColumn("availability", F.col("up_samples") / F.col("samples"))


def series_deltas(samples: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Each sample with its predecessor in the series: ``prev_value`` and elapsed seconds.

    Rows are partitioned by (series, time bucket) and lagged within the bucket. The
    predecessor of a bucket's first sample is the latest sample of the series' most
    recent earlier non-empty bucket: a per-bucket summary (one row per bucket) is
    shifted one bucket along the series and joined back on (series, bucket), which the
    lagged rows are already partitioned by. The summary and the lagged rows each read the
    samples, and no task holds more than one bucket of a series.
    """
    b = bucket_seconds * MICROS
    t = epoch_micros(F.col("sample_ts"))
    rows = samples.select(
        "*", t.alias("t"), F.floor(t / F.lit(b)).cast("long").alias("bucket"),
        # Never-null keys: a null job or instance is a series of its own, a sample
        # without a time sorts before every bucket, and the join below infers no
        # not-null filter that would give its summary branch a scan of its own.
        F.struct(*SERIES).alias("_series"),
        F.coalesce(F.floor(t / F.lit(b)).cast("long"), F.lit(-(2 ** 63))).alias("_bucket"),
    )
    w = Window.partitionBy("_series", "_bucket").orderBy("t", "value")
    lagged = rows.select(
        *SERIES, "_series", "_bucket", "bucket", "t", "sample_ts", "value",
        F.lag("value").over(w).alias("_lag_value"), F.lag("t").over(w).alias("_lag_t"),
        (F.row_number().over(w) == 1).alias("_first"),
    )
    last = rows.groupBy("_series", "_bucket").agg(F.max(F.struct("t", "value")).alias("_last"))
    carry = last.select(
        "_series", F.lead("_bucket").over(Window.partitionBy("_series").orderBy("_bucket")).alias("_bucket"),
        F.col("_last.t").alias("_carry_t"), F.col("_last.value").alias("_carry_value"),
    ).where(F.col("_bucket").isNotNull())
    joined = lagged.join(carry, ["_series", "_bucket"], "left")
    first = F.col("_first")
    return joined.select(
        *SERIES, "bucket", "t", "sample_ts", "value",
        F.when(first, F.col("_carry_value")).otherwise(F.col("_lag_value")).alias("prev_value"),
        F.when(first, F.col("_carry_t")).otherwise(F.col("_lag_t")).alias("prev_t"),
    ).withColumn("elapsed_s", (F.col("t") - F.col("prev_t")) / F.lit(float(MICROS)))


def counter_rate(samples: DataFrame, metric: str = "process_cpu_seconds_total", range_seconds: int = 60,
                 bucket_seconds: int = 3600) -> DataFrame:
    """Per-second increase of a counter over the trailing ``range_seconds``, per sample.

    delta = value - previous value, or the value itself after a drop (a restart);
    rate = sum of deltas / sum of elapsed seconds over samples with a predecessor whose
    time lies in ``(t - range, t]``; null when there are none. No extrapolation.
    Deltas from the last ``range`` of each bucket are also sent, by one explode, to the
    next bucket, so the trailing sum runs per (series, bucket) over one pass.
    """
    if range_seconds > bucket_seconds:
        raise ValueError("range_seconds must not exceed bucket_seconds")
    d = series_deltas(clean_samples(samples, metric), bucket_seconds)
    delta = (
        F.when(F.col("prev_value").isNull(), F.lit(None).cast("double"))
        .when(F.col("value") < F.col("prev_value"), F.col("value"))
        .otherwise(F.col("value") - F.col("prev_value"))
    )
    r = range_seconds * MICROS
    b = bucket_seconds * MICROS
    in_tail = F.col("t") >= (F.col("bucket") + 1) * F.lit(b) - F.lit(r)
    targets = F.when(in_tail, F.array(F.col("bucket"), F.col("bucket") + 1)).otherwise(F.array(F.col("bucket")))
    sent = d.select(*SERIES, "bucket", "t", "sample_ts", delta.alias("delta"), "elapsed_s",
                    F.explode(targets).alias("to_bucket"))
    w = Window.partitionBy(*SERIES, "to_bucket").orderBy("t").rangeBetween(-(r - 1), 0)
    summed = sent.select(
        "*", F.sum("delta").over(w).alias("sum_delta"), F.sum("elapsed_s").over(w).alias("sum_elapsed"))
    return summed.where(F.col("to_bucket").eqNullSafe(F.col("bucket"))).select(
        *SERIES, "sample_ts",
        F.when(F.col("sum_elapsed") > 0, F.col("sum_delta") / F.col("sum_elapsed")).alias("rate"),
    )


def counter_resets(samples: DataFrame, metric: str = "process_cpu_seconds_total", bucket_seconds: int = 3600) -> DataFrame:
    """Per series: samples, drops below the previous sample (restarts), first and last time."""
    d = series_deltas(clean_samples(samples, metric), bucket_seconds)
    return d.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("value") < F.col("prev_value")).alias("resets"),
        F.min("sample_ts").alias("first_ts"),
        F.max("sample_ts").alias("last_ts"),
    )


# ---------------------------------------------------------------- request logs

def request_log_summary(log: DataFrame, text_chars: int = 120) -> DataFrame:
    """Per load-test run: calls, successes, failures, throughput, latency, first failure text.

    A call ends at ``started_at + latency_s``; throughput is calls per second from the
    earliest start to the latest end (null for a zero span). The sample failure is the
    earliest-started failed call's text (ties: smallest call id), cut to ``text_chars``.
    """
    start = epoch_micros(F.col("started_at"))
    end = start + (F.col("latency_s") * F.lit(float(MICROS)))
    failed_first = F.min(F.when(~F.col("ok"), F.struct(start.alias("s"), F.col("call_id"), F.col("response_text"))))
    agg = log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("ok")).alias("successes"),
        F.min(start).alias("first_start"),
        F.max(end).alias("last_end"),
        F.avg("latency_s").alias("avg_latency_s"),
        F.max("latency_s").alias("max_latency_s"),
        failed_first.alias("failed_first"),
    )
    span = (F.col("last_end") - F.col("first_start")) / F.lit(float(MICROS))
    return agg.select(
        "run_id", "calls", "successes", (F.col("calls") - F.col("successes")).alias("failures"),
        F.when(span > 0, F.col("calls") / span).alias("throughput"),
        "avg_latency_s", "max_latency_s",
        F.substring(F.col("failed_first.response_text"), 1, text_chars).alias("sample_failure"),
    )


def latency_percentiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per run: calls and approximate p50, p95 and p99 of latency, failures included."""
    q = F.percentile_approx("latency_s", F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)), accuracy)
    return log.groupBy("run_id").agg(F.count(F.lit(1)).alias("calls"), q.alias("q")).select(
        "run_id", "calls", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s"), F.col("q")[2].alias("p99_s"))

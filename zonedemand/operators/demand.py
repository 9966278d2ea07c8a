"""Demand cells, zone thresholds and labels.

A cell is (zone, hour, day_of_week, month) of the pickup wall clock: a recurring
calendar slot, so years merge. A zone's threshold is the mean trip count over the
cells it was observed in, and a cell is HIGH when its count is strictly above it.

Plan shape: one scan reading only the needed columns, one partial-plus-final hash
aggregate per cell (map-side combining absorbs busy zones), then one window
partitioned by zone over the cells. A zone has at most 24 x 7 x 12 = 2,016 cells, so
each window partition stays small whatever the trip volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonedemand.functions import (
    calendar_columns,
    exact_total,
    mean_from_parts,
    merged_total,
    nan_to_null,
    weekend_flag,
    value_count,
)
from zonedemand.operators.trips import TAXI, TripColumns, project_trips

CELL = ("PULocationID", "hour", "day_of_week", "month")

GOLD_COLUMNS = (
    "PULocationID", "hour", "day_of_week", "month", "is_weekend", "ride_count",
    "avg_trip_distance", "avg_fare_amount", "location_threshold", "demand_label", "label",
)
TRAINING_COLUMNS = (
    "PULocationID", "hour", "day_of_week", "month", "is_weekend", "ride_count",
    "location_threshold", "label",
)


def with_calendar(trips: DataFrame, cols: TripColumns = TAXI) -> DataFrame:
    """Projected trips plus hour, day_of_week (Sunday = 1) and month of the pickup."""
    ts = F.col(cols.pickup)
    return trips.select("*", *[c.alias(n) for n, c in calendar_columns(ts).items()])


def valid_cell_rows(trips: DataFrame, cols: TripColumns = TAXI, measures: bool = True) -> DataFrame:
    """Valid trips (pickup time and zone present) with their cell columns.

    The zone is renamed to ``PULocationID`` so every cell table shares one key.
    """
    projected = project_trips(trips, cols, measures=measures)
    rows = with_calendar(projected, cols).where(F.col(cols.pickup).isNotNull() & F.col(cols.zone).isNotNull())
    if cols.zone != "PULocationID":
        rows = rows.withColumnRenamed(cols.zone, "PULocationID")
    return rows


def cell_partials(rows: DataFrame, distance: str = "trip_distance", fare: str = "fare_amount",
                  keys: tuple[str, ...] = CELL) -> DataFrame:
    """Mergeable per-cell parts: count, and exact sum and count of each measure.

    Sums of parts are exact, so partials from tasks, files or micro-batches roll up to
    the same means as a single pass.
    """
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("ride_count"),
        exact_total(F.col(distance)).alias("total_trip_distance"),
        value_count(F.col(distance)).alias("n_trip_distance"),
        exact_total(F.col(fare)).alias("total_fare_amount"),
        value_count(F.col(fare)).alias("n_fare_amount"),
    )


def finish_cells(partials: DataFrame, keys: tuple[str, ...] = CELL) -> DataFrame:
    """Merge cell partials (of any split) into counts and rounded exact means."""
    merged = partials.groupBy(*keys).agg(
        F.sum("ride_count").alias("ride_count"),
        merged_total("total_trip_distance").alias("total_trip_distance"),
        F.sum("n_trip_distance").alias("n_trip_distance"),
        merged_total("total_fare_amount").alias("total_fare_amount"),
        F.sum("n_fare_amount").alias("n_fare_amount"),
    )
    return merged.select(
        *keys,
        F.col("ride_count").cast("long").alias("ride_count"),
        mean_from_parts(F.col("total_trip_distance"), F.col("n_trip_distance")).alias("avg_trip_distance"),
        mean_from_parts(F.col("total_fare_amount"), F.col("n_fare_amount")).alias("avg_fare_amount"),
    )


def aggregate_cells(rows: DataFrame, distance: str = "trip_distance", fare: str = "fare_amount") -> DataFrame:
    """Count and exact rounded means per cell, with the weekend flag, in one aggregate."""
    return rows.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("ride_count"),
        mean_from_parts(exact_total(F.col(distance)), value_count(F.col(distance))).alias("avg_trip_distance"),
        mean_from_parts(exact_total(F.col(fare)), value_count(F.col(fare))).alias("avg_fare_amount"),
    ).select(
        *CELL, weekend_flag(F.col("day_of_week")).alias("is_weekend"),
        "ride_count", "avg_trip_distance", "avg_fare_amount",
    )


def demand_cells(trips: DataFrame, cols: TripColumns = TAXI) -> DataFrame:
    """Per cell: is_weekend, ride_count and mean distance and fare (3 decimals, half up)."""
    return aggregate_cells(valid_cell_rows(trips, cols), cols.distance, cols.fare)


def demand_counts(trips: DataFrame, cols: TripColumns = TAXI) -> DataFrame:
    """Per cell: is_weekend and ride_count, reading only pickup time and zone."""
    rows = valid_cell_rows(trips, cols, measures=False)
    return rows.groupBy(*CELL).agg(F.count(F.lit(1)).alias("ride_count")).select(
        *CELL, weekend_flag(F.col("day_of_week")).alias("is_weekend"), "ride_count"
    )


def zone_thresholds(cells: DataFrame) -> DataFrame:
    """Per zone: observed cells and the unrounded mean ride_count over them.

    Unobserved slots are not zero-filled: the norm is the zone's own observed mean.
    """
    return cells.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("cells"),
        F.avg("ride_count").alias("location_threshold"),
    )


def attach_thresholds(cells: DataFrame) -> DataFrame:
    """Add each zone's threshold to its cells, as a window over the zone's cells.

    Equivalent to joining :func:`zone_thresholds` back on the zone, but reuses the cell
    aggregate instead of computing it twice.
    """
    zone = Window.partitionBy("PULocationID")
    return cells.withColumn("location_threshold", F.avg("ride_count").over(zone))


def demand_label(ride_count: Column, threshold: Column) -> Column:
    """'HIGH' when the count is strictly above the threshold (a tie is LOW)."""
    return F.when(ride_count > threshold, F.lit("HIGH")).otherwise(F.lit("LOW"))


def label_cells(cells: DataFrame) -> DataFrame:
    """Threshold, text label and numeric label (1.0 HIGH, 0.0 LOW) for each cell."""
    labelled = attach_thresholds(cells)
    text = demand_label(F.col("ride_count"), F.col("location_threshold"))
    return labelled.withColumn("demand_label", text).withColumn(
        "label", F.when(text == "HIGH", F.lit(1.0)).otherwise(F.lit(0.0))
    )


def gold_features(trips: DataFrame, cols: TripColumns = TAXI) -> DataFrame:
    """The gold feature table: labelled cells with counts, means and thresholds."""
    return label_cells(demand_cells(trips, cols)).select(*GOLD_COLUMNS)


def gold_from_cell_rows(rows: DataFrame) -> DataFrame:
    """Gold features from rows that already carry cell columns and measures."""
    return label_cells(aggregate_cells(rows)).select(*GOLD_COLUMNS)


def training_table(trips: DataFrame, cols: TripColumns = TAXI) -> DataFrame:
    """Labelled cells for the classifier, built from pickup time and zone only."""
    return label_cells(demand_counts(trips, cols)).select(*TRAINING_COLUMNS)


def training_from_gold(gold: DataFrame) -> DataFrame:
    """The training columns of an already built gold table."""
    return gold.select(*TRAINING_COLUMNS)


def label_distribution(training: DataFrame) -> DataFrame:
    """Cells per label value, to check class balance before training."""
    return training.groupBy("label").agg(F.count(F.lit(1)).alias("cells"))


def stage_row_counts(trips: DataFrame, cols: TripColumns = TAXI) -> DataFrame:
    """Rows at each stage of the gold job: input, valid, gold, training and high.

    One scan and one chain of exchanges: every input row is grouped by its (possibly
    null) cell key, so invalid rows land in null-keyed groups. The zone threshold
    window and the final counts take only the valid groups through conditional
    expressions rather than a filter, which the optimizer would push into a second,
    differently filtered scan.
    """
    projected = with_calendar(project_trips(trips, cols, measures=False), cols)
    if cols.zone != "PULocationID":
        projected = projected.withColumnRenamed(cols.zone, "PULocationID")
    groups = projected.groupBy(*CELL).agg(F.count(F.lit(1)).alias("ride_count"))
    valid = F.col("PULocationID").isNotNull() & F.col("hour").isNotNull()
    rides = F.col("ride_count")
    threshold = F.avg(F.when(valid, rides)).over(Window.partitionBy("PULocationID"))
    flagged = groups.select(rides, valid.alias("_valid"),
                            (valid & (demand_label(rides, threshold) == "HIGH")).alias("_high"))
    totals = flagged.agg(
        F.sum("ride_count").alias("input"),
        F.sum(F.when(F.col("_valid"), rides).otherwise(F.lit(0))).alias("valid"),
        F.count_if(F.col("_valid")).alias("gold"),
        F.count_if(F.col("_high")).alias("high"),
    )
    stages = F.expr("stack(5, 'input', input, 'valid', valid, 'gold', gold, 'training', gold, 'high', high)"
                    " as (stage, rows)")
    return totals.select(stages).select(
        "stage", F.coalesce(F.col("rows").cast("long"), F.lit(0).cast("long")).alias("rows"))


def preview(gold: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` gold rows in cell order: a repeatable preview (planned as top-k)."""
    return gold.orderBy(*CELL).limit(n)


def zone_demand_summary(gold: DataFrame) -> DataFrame:
    """Per zone: valid trips, observed cells, HIGH cells, threshold and busiest cell count."""
    return gold.groupBy("PULocationID").agg(
        F.sum("ride_count").cast("long").alias("valid_trips"),
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("demand_label") == "HIGH").alias("high_cells"),
        F.max("location_threshold").alias("location_threshold"),
        F.max("ride_count").alias("max_ride_count"),
    )


def citywide_high_share(gold: DataFrame) -> DataFrame:
    """Per hour and weekday over all zones and months: cells, HIGH cells and their share."""
    return gold.groupBy("hour", "day_of_week").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("demand_label") == "HIGH").alias("high_cells"),
    ).withColumn("high_share", F.col("high_cells") / F.col("cells"))


def approx_trip_quantiles(trips: DataFrame, cols: TripColumns = TAXI, accuracy: int = 10_000) -> DataFrame:
    """Per zone: valid trips and approximate p50/p90 of fare and distance.

    ``percentile_approx`` keeps a mergeable sketch per task, so a zone holding a large
    share of all trips is summarised map-side; with the default accuracy the rank
    error is at most 1/10,000 of the zone's values.
    """
    rows = valid_cell_rows(trips, cols)
    fare = nan_to_null(F.col(cols.fare))
    dist = nan_to_null(F.col(cols.distance))
    q = F.array(F.lit(0.5), F.lit(0.9))
    agg = rows.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx(fare, q, accuracy).alias("fare_q"),
        F.percentile_approx(dist, q, accuracy).alias("dist_q"),
    )
    return agg.select(
        "PULocationID", "trips",
        F.col("fare_q")[0].alias("fare_p50"), F.col("fare_q")[1].alias("fare_p90"),
        F.col("dist_q")[0].alias("distance_p50"), F.col("dist_q")[1].alias("distance_p90"),
    )


def reconcile_cells(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Every cell of either side with both counts and mean fares, and whether they agree.

    A cell that one side lacks counts 0 there and has no fare. Two missing fares agree.
    """
    sides = [side.select(*CELL, F.col("ride_count").alias(f"{name}_trips"), F.col("avg_fare_amount").alias(f"{name}_fare"))
             for name, side in (("batch", batch), ("stream", stream))]
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("batch_trips", "stream_trips")]
    return sides[0].join(sides[1], list(CELL), "full").select(*CELL, *counts, "batch_fare", "stream_fare").withColumn(
        "agrees", (F.col("batch_trips") == F.col("stream_trips")) & F.col("batch_fare").eqNullSafe(F.col("stream_fare")))

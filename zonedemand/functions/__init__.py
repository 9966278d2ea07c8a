"""Column expressions shared by batch, streaming and scoring code."""

from zonedemand.functions.calendar import (
    calendar_columns,
    epoch_micros,
    hour_start,
    iso_to_sunday_first,
    pickup_timestamp,
    sunday_first_to_iso,
    weekday_name,
    weekend_flag,
)
from zonedemand.functions.numeric import (
    exact_total,
    mean_from_parts,
    merged_total,
    nan_to_null,
    rounded_mean,
    sigmoid,
    value_count,
)

__all__ = [
    "calendar_columns",
    "epoch_micros",
    "exact_total",
    "hour_start",
    "iso_to_sunday_first",
    "mean_from_parts",
    "merged_total",
    "nan_to_null",
    "pickup_timestamp",
    "rounded_mean",
    "sigmoid",
    "sunday_first_to_iso",
    "value_count",
    "weekday_name",
    "weekend_flag",
]

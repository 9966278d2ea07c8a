"""Calendar expressions.

A *cell* is a recurring calendar slot of a zone: (zone, hour, day_of_week, month).
Every table here numbers weekdays Sunday = 1 ... Saturday = 7 (Spark's ``dayofweek``);
messages on the wire may use ISO numbering (Monday = 1 ... Sunday = 7) and are
converted on the way in and out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType

# Display names for day_of_week, Sunday = 1 first.
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

_DATE_AND_TIME = r"^\s*\d{4}-\d{1,2}-\d{1,2}[ T]\d{1,2}:\d{1,2}"

_MICROS_PER_DAY = 86_400_000_000


def pickup_timestamp(col: Column | str, dtype=None) -> Column:
    """Wall-clock ``timestamp_ntz`` from a timestamp or ISO text column.

    Text may use ``T`` or a space, a fraction and an offset; the written wall clock is
    kept and anything unparseable (including impossible dates, and dates without a
    time) becomes null rather than failing the job under ANSI mode.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, TimestampNTZType):
        return c
    if isinstance(dtype, StringType) or dtype is None:
        return F.when(c.rlike(_DATE_AND_TIME), c.try_cast("timestamp_ntz"))
    if isinstance(dtype, TimestampType):
        return c.cast("timestamp_ntz")
    return c.try_cast("string").try_cast("timestamp_ntz")


def calendar_columns(ts: Column) -> dict[str, Column]:
    """hour 0-23, day_of_week Sunday = 1 ... Saturday = 7 and month 1-12 of a wall clock."""
    return {
        "hour": F.hour(ts).cast("int"),
        "day_of_week": F.dayofweek(ts).cast("int"),
        "month": F.month(ts).cast("int"),
    }


def hour_start(ts: Column) -> Column:
    """The start of a wall clock's hour, with its date; no time zone is involved."""
    return ts - F.make_dt_interval(mins=F.minute(ts), secs=F.date_part(F.lit("SECOND"), ts))


def weekend_flag(day_of_week: Column) -> Column:
    """1 for Sunday (1) and Saturday (7), else 0; null stays null."""
    return day_of_week.isin(1, 7).cast("int")


def iso_to_sunday_first(iso_day: Column) -> Column:
    """Monday = 1 ... Sunday = 7 into Sunday = 1 ... Saturday = 7."""
    return (iso_day % 7 + 1).cast("int")


def sunday_first_to_iso(day_of_week: Column) -> Column:
    """Sunday = 1 ... Saturday = 7 into Monday = 1 ... Sunday = 7."""
    return ((day_of_week + 5) % 7 + 1).cast("int")


def weekday_name(day_of_week: Column) -> Column:
    """English weekday name for day_of_week 1-7 (Sunday = 1); null otherwise."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.when(day_of_week.between(1, 7), F.element_at(names, day_of_week))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a ``timestamp_ntz`` wall clock.

    Computed from the date and the time of day so the result never depends on the
    session time zone (casting to ``timestamp`` would shift across DST changes).
    """
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (
        F.unix_date(F.to_date(ts)).cast("long") * F.lit(_MICROS_PER_DAY)
        + F.hour(ts).cast("long") * F.lit(3_600_000_000)
        + F.minute(ts).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )

"""Trip events on the wire: encoding, decoding, quarantine and retry analysis.

A message is ``(key, value)``: the key is the pickup zone as UTF-8 decimal text, the
value a UTF-8 JSON object with eleven fields. On the wire weekdays may use ISO
numbering (Monday = 1 ... Sunday = 7); tables always use Sunday = 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from zonedemand.functions import (
    calendar_columns,
    iso_to_sunday_first,
    nan_to_null,
    pickup_timestamp,
    sunday_first_to_iso,
)
from zonedemand.operators.trips import TAXI, TripColumns

# The fixed event schema; every field is nullable and a field of the wrong JSON type
# reads as null.
EVENT_SCHEMA = StructType([
    StructField("event_id", LongType()),
    StructField("tpep_pickup_datetime", StringType()),
    StructField("PULocationID", IntegerType()),
    StructField("DOLocationID", IntegerType()),
    StructField("passenger_count", DoubleType()),
    StructField("trip_distance", DoubleType()),
    StructField("fare_amount", DoubleType()),
    StructField("hour", IntegerType()),
    StructField("month", IntegerType()),
    StructField("day_of_week", IntegerType()),
    StructField("ingested_at", StringType()),
])

DECODED_COLUMNS = (
    "msg_partition", "msg_offset", "event_id", "pickup_ts", "PULocationID", "DOLocationID",
    "passenger_count", "trip_distance", "fare_amount", "hour", "month", "day_of_week",
)


def _text(value: Column) -> Column:
    """Bytes as text; those that are not UTF-8 become replacement characters."""
    return F.make_valid_utf8(value.cast("string"))


def parse_events(messages: DataFrame, iso_weekdays: bool = True, keep: tuple[str, ...] = ("msg_partition", "msg_offset")) -> DataFrame:
    """Every message with its decoded fields and a rejection ``reason`` (null when kept).

    Reasons, first that applies: 'no_value' (null or empty value), 'malformed' (not a
    JSON object in UTF-8), 'bad_pickup' (pickup text missing or not a date-time), 'no_zone'.
    Hour and month are the sent values, else derived from the pickup; a sent weekday in
    ISO numbering is converted to Sunday = 1, else derived. NaN numbers read as null.
    """
    # Some producers write bare NaN and Infinity, which JSON doesn't have; they read as null.
    text = F.regexp_replace(_text(F.col("value")), r"([:\[,]\s*)-?(NaN|Infinity)(\s*[,}\]])", "$1null$3")
    # Spark's parsers stop at the end of the first value. Only text that is one whole value fits
    # both into a list and into an object. Naming the (default) parse mode keeps one parse for all fields.
    listed = F.from_json(F.concat(F.lit("["), "_text", F.lit("]")), ArrayType(EVENT_SCHEMA), {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"})
    whole = (F.json_object_keys(F.concat(F.lit('{"v":'), "_text", F.lit("}"))) == F.array(F.lit("v"))) & F.is_valid_utf8(F.col("value").cast("string"))
    read = messages.select(*keep, "value", text.alias("_text")).select(*keep, "value", listed.alias("_listed"), whole.alias("_whole"))
    # Taken out of its list by a generator, past which no filter is pushed: a filter would parse again.
    read = read.select(*keep, "value", F.explode_outer(F.when(F.col("_whole") & (F.size("_listed") == 1), F.col("_listed"))).alias("_event"))
    ev = F.col("_event")
    ts = pickup_timestamp(ev["tpep_pickup_datetime"], StringType())
    derived = calendar_columns(ts)
    sent_dow = ev["day_of_week"]
    dow = iso_to_sunday_first(sent_dow) if iso_weekdays else sent_dow
    parsed = read.select(
        *keep, "value",
        ev["event_id"].alias("event_id"),
        ts.alias("pickup_ts"),
        ev["PULocationID"].alias("PULocationID"),
        ev["DOLocationID"].alias("DOLocationID"),
        nan_to_null(ev["passenger_count"]).alias("passenger_count"),
        nan_to_null(ev["trip_distance"]).alias("trip_distance"),
        nan_to_null(ev["fare_amount"]).alias("fare_amount"),
        F.coalesce(ev["hour"], derived["hour"]).alias("hour"),
        F.coalesce(ev["month"], derived["month"]).alias("month"),
        F.coalesce(dow, derived["day_of_week"]).cast("int").alias("day_of_week"),
        ev.isNotNull().alias("_is_object"),
    )
    reason = (
        F.when(F.col("value").isNull() | (F.length(F.col("value")) == 0), F.lit("no_value"))
        .when(~F.col("_is_object"), F.lit("malformed"))
        .when(F.col("pickup_ts").isNull(), F.lit("bad_pickup"))
        .when(F.col("PULocationID").isNull(), F.lit("no_zone"))
    )
    return parsed.withColumn("reason", reason).drop("_is_object")


def decode_trip_messages(messages: DataFrame, iso_weekdays: bool = True) -> DataFrame:
    """Typed trip rows from messages with a pickup time and zone (zone 0 stays)."""
    return parse_events(messages, iso_weekdays).where(F.col("reason").isNull()).select(*DECODED_COLUMNS)


def kept_events(messages: DataFrame, iso_weekdays: bool = True) -> DataFrame:
    """As :func:`decode_trip_messages`, with the time at which each record was published."""
    parsed = parse_events(messages, iso_weekdays, ("msg_partition", "msg_offset", "published_at"))
    return parsed.where(F.col("reason").isNull()).select(*DECODED_COLUMNS, "published_at")


def message_quarantine(messages: DataFrame, iso_weekdays: bool = True) -> DataFrame:
    """Messages that decoding rejects, with the reason and the raw text."""
    return parse_events(messages, iso_weekdays).where(F.col("reason").isNotNull()).select(
        "msg_partition", "msg_offset", "reason", _text(F.col("value")).alias("raw_value"))


def repeated_messages(messages: DataFrame) -> DataFrame:
    """Contents (key and value bytes) that arrived in two or more records.

    Records are grouped by key and the SHA-256 of the value, computed map-side, so the
    shuffle carries a 64-character digest instead of each payload.
    """
    digest = F.sha2(F.col("value"), 256)
    return (
        messages.select("key", digest.alias("value_sha256"), "published_at")
        .groupBy("key", "value_sha256")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("published_at").alias("first_published"),
             F.max("published_at").alias("last_published"))
        .where(F.col("copies") >= 2)
        .select(_text(F.col("key")).alias("zone_key"), "copies", "first_published", "last_published", "value_sha256")
    )


# ---------------------------------------------------------------- encoding

def dense_ids(df: DataFrame, name: str = "event_id", start: int = 1) -> DataFrame:
    """Number rows ``start, start + 1, ...`` without a global sort or single-task window.

    Each row's position in its partition comes from ``monotonically_increasing_id``;
    partition offsets are a running sum over per-partition counts (one row per
    partition), broadcast back. Numbers follow partition order, so they follow file
    order for a plain scan.
    """
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    pos = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return tagged.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.coalesce(F.col("_off"), F.lit(0)) + pos + F.lit(start)).cast("long")
    ).drop("_pid", "_mid", "_off")


def first_n_in_file_order(df: DataFrame, n: int = 1000, name: str = "event_id") -> DataFrame:
    """The first ``n`` rows of a file scan, of any format, numbered from 1.

    File order is (file path, block within the file, row within the block). Blocks are
    counted first, and each row's number is its block's offset plus its place in the
    block; so no rows are sorted, and blocks after the ``n``-th row are dropped by the join.
    """
    rows = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_at"))
    blocks = rows.groupBy("_file", "_block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    needed = blocks.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).where(F.col("_before") < n)
    numbered = rows.join(needed, ["_file", "_block"]).withColumn(name, F.col("_before") + F.col("_at") - F.col("_first") + 1)
    return numbered.where(F.col(name) <= n).drop("_file", "_block", "_at", "_first", "_rows", "_before")


def encode_trip_events(trips: DataFrame, cols: TripColumns = TAXI, ingested_at: Column | None = None,
                       iso_weekdays: bool = True, id_col: str = "event_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """Keyed JSON trip events: ``key`` is the zone text ('0' when null), ``value`` the event.

    The columns named in ``keep`` stay beside them.

    Every field is written, nulls as null. Zones default to 0 and measures to 0 when
    null or NaN; hour, month and weekday (ISO numbering on the wire by default) are null
    when the pickup is. ``ingested_at`` defaults to the current UTC time with a 'Z'.
    """
    ts = pickup_timestamp(F.col(cols.pickup), trips.schema[cols.pickup].dataType)
    cal = calendar_columns(ts)
    dow = sunday_first_to_iso(cal["day_of_week"]) if iso_weekdays else cal["day_of_week"]
    zone = F.coalesce(F.col(cols.zone).cast("int"), F.lit(0))
    if ingested_at is None:
        ingested_at = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                    "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")

    def zero_fill(name: str) -> Column:
        return F.coalesce(nan_to_null(F.col(name)), F.lit(0.0)) if name in trips.columns else F.lit(0.0)

    event = F.struct(
        F.col(id_col).cast("long").alias("event_id"),
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss").alias("tpep_pickup_datetime"),
        zone.alias("PULocationID"),
        (F.coalesce(F.col(cols.dropoff_zone).cast("int"), F.lit(0)) if cols.dropoff_zone in trips.columns
         else F.lit(0)).alias("DOLocationID"),
        zero_fill(cols.distance).alias("trip_distance"),
        zero_fill(cols.fare).alias("fare_amount"),
        zero_fill(cols.passengers).alias("passenger_count"),
        cal["hour"].alias("hour"),
        cal["month"].alias("month"),
        dow.alias("day_of_week"),
        ingested_at.alias("ingested_at"),
    )
    return trips.select(
        *keep,
        F.encode(zone.cast("string"), "UTF-8").alias("key"),
        F.encode(F.to_json(event, {"ignoreNullFields": "false"}), "UTF-8").alias("value"),
    )

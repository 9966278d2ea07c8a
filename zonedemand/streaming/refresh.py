"""Nightly refresh: new trips from the live topic join the history once, and the gold table follows.

The refresh keeps its state in one folder. ``trips`` holds what was added to the history,
``rejected`` the records that decoding rejects, and ``cells`` the mergeable parts of every
cell, of the history first and then of each batch. So the gold table is rebuilt from cells:
the history is read on the first night only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonedemand.functions import calendar_columns, weekend_flag
from zonedemand.operators import demand, messages
from zonedemand.operators.trips import TAXI, TripColumns
from zonedemand.sources.tables import write_overwrite
from zonedemand.streaming.jobs import write_batch_partition
from zonedemand.streaming.topic import child_names, has_batch_output, read_topic

_ADDED = "content string"
_CHANGES = ("old_ride_count", "ride_count", "old_label", "demand_label")


def _content(key: str = "key", value: str = "value") -> Column:
    """Digest of a record's key and value bytes; a null key differs from an empty one."""
    length = F.coalesce(F.octet_length(key), F.lit(-1)).cast("string")
    return F.sha2(F.concat(F.encode(F.concat(length, F.lit(":")), "UTF-8"), F.coalesce(F.col(key), F.lit(b"")), F.col(value)), 256)


@dataclass
class TripAdder:
    """``foreachBatch`` callback: add each trip of a batch that no earlier batch has, and its cells.

    Earlier batches are told by their ids, so a batch that is run again after a crash gives
    the same rows and replaces its own.
    """

    store: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = messages.parse_events(batch, keep=("msg_partition", "msg_offset", "key")).persist(StorageLevel.MEMORY_AND_DISK)
        sent = parsed.where("reason is null").withColumn("content", _content()).dropDuplicates(["content"])
        if has_batch_output(spark, f"{self.store}/trips"):
            added = spark.read.schema(_ADDED).parquet(f"{self.store}/trips").where(F.col("batch_id") < batch_id)
            sent = sent.join(added.select("content"), "content", "left_anti")
        new = sent.select(F.col("pickup_ts").alias(TAXI.pickup), "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
                          "fare_amount", "content").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch_partition(parsed.where("reason is not null").select("msg_partition", "msg_offset", "reason", "value"),
                                  f"{self.store}/rejected", batch_id)
            write_batch_partition(demand.cell_partials(_with_slot(new)), f"{self.store}/cells", batch_id)
            write_batch_partition(new, f"{self.store}/trips", batch_id)
        finally:
            new.unpersist()
            parsed.unpersist()


def _with_slot(trips: DataFrame) -> DataFrame:
    return trips.withColumns(calendar_columns(F.col(TAXI.pickup)))


def _gold(cells: DataFrame) -> DataFrame:
    totals = demand.finish_cells(cells).withColumn("is_weekend", weekend_flag(F.col("day_of_week")))
    return demand.label_cells(totals).select(*demand.GOLD_COLUMNS)


def refresh_gold(spark: SparkSession, trips: DataFrame, source: str, store: str, gold_output: str, changes_output: str,
                 topic: str | None = None, cols: TripColumns = TAXI) -> DataFrame:
    """Take in what is new on the topic, replace the gold table, and return the cells that changed.

    ``trips`` is the history before the first refresh. A trip sent several times, in one
    night or several, counts once. A changed cell is one that the gold table lacked or held
    with another count or label; ``old_ride_count`` is 0 and ``old_label`` null when it lacked
    it. Changes are written before the table is replaced, so a refresh that stops in between
    reports them again when it is run again.
    """
    cells = f"{store}/cells"
    if "batch_id=-1" not in child_names(spark, cells):
        rows = demand.valid_cell_rows(trips, cols)
        write_batch_partition(demand.cell_partials(rows, cols.distance, cols.fare), cells, -1)
    read_topic(spark, source, topic).writeStream.foreachBatch(TripAdder(store)).option(
        "checkpointLocation", f"{store}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    schema = demand.cell_partials(demand.valid_cell_rows(trips, cols), cols.distance, cols.fare).schema
    parts = spark.read.schema(schema).parquet(cells)
    refreshed = _gold(parts)
    old = spark.read.parquet(gold_output) if child_names(spark, gold_output) else _gold(parts.where("batch_id = -1"))
    before = old.select(*demand.CELL, F.col("ride_count").alias("old_ride_count"), F.col("demand_label").alias("old_label"))
    changed = refreshed.join(before, list(demand.CELL), "left").where(
        ~F.col("ride_count").eqNullSafe(F.col("old_ride_count")) | ~F.col("demand_label").eqNullSafe(F.col("old_label")))
    write_overwrite(changed.withColumn("old_ride_count", F.coalesce("old_ride_count", F.lit(0).cast("long"))).select(*demand.CELL, *_CHANGES), changes_output)
    write_overwrite(refreshed, gold_output)
    return spark.read.parquet(changes_output)

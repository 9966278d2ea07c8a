"""Profile of a table: per column, what is missing, how many values differ and what range they span."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, FractionalType, IntegralType, StringType, TimestampNTZType, TimestampType

# A value in the slot of its kind; the others are null.
_SLOTS = (("whole", "long"), ("real", "double"), ("text", "string"), ("moment", "timestamp_ntz"))

#: Rows whose values a task gathers at a time, on average. It holds every different one.
TASK_ROWS = 250_000


def _slotted(name: str, dtype: DataType) -> Column:
    value, slots = F.col(f"`{name}`"), {}
    if isinstance(dtype, IntegralType):
        slots["whole"] = value
    elif isinstance(dtype, DecimalType):
        slots = {"real": value, "text": value.cast("string")}  # the text tells apart what doubles don't
    elif isinstance(dtype, FractionalType):
        slots["real"] = value.cast("double") + F.lit(0.0)  # -0.0 becomes 0.0
    elif isinstance(dtype, (TimestampType, TimestampNTZType)):
        slots["moment"] = value
    elif isinstance(dtype, (StringType, DateType)):
        slots["text"] = value
    else:
        slots["text"] = F.when(value.isNotNull(), F.to_json(F.struct(value.alias("v"))))
    return F.struct(F.lit(name).alias("column_name"), *[slots.get(k, F.lit(None)).cast(t).alias(k) for k, t in _SLOTS])


def profile_table(table: DataFrame) -> DataFrame:
    """Per column: rows, nulls, NaNs, exact number of different values, and extremes.

    Rows are counted and dealt at random over portions of bounded size, so that no task
    needs memory in proportion to its file. Each row gives one (column, value) pair for
    each column, equal pairs are counted (within portions first, so a hot value never
    gathers), and the counts are summed up by column. An empty table gives one row for each
    column too. Extremes that don't apply to a column's type are null.
    """
    portions = max(table.sparkSession.sparkContext.defaultParallelism, math.ceil(table.count() / TASK_ROWS))
    pairs = F.explode(F.array(*[_slotted(f.name, f.dataType) for f in table.schema])).alias("p")
    dealt = table.withColumn("_portion", F.floor(F.rand(0) * portions)).repartition(portions, "_portion")
    pair = ["column_name", *[k for k, _ in _SLOTS]]
    counted = dealt.select("_portion", pairs).select("_portion", "p.*").groupBy("_portion", *pair).agg(F.count(F.lit(1)).alias("n"))
    values = counted.repartition(portions, *pair).groupBy(*pair).agg(F.sum("n").alias("n"))
    null = F.coalesce(*[F.col(k).cast("string") for k, _ in _SLOTS]).isNull()
    nan = F.coalesce(F.isnan("real"), F.lit(False))
    number = F.when(~nan, F.coalesce(F.col("real"), F.col("whole").cast("double")))
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(null, F.col("n"))).alias("nulls"), F.sum(F.when(nan, F.col("n"))).alias("nans"),
        F.count_if(~null & ~nan).alias("distinct_values"), F.min(number).alias("min_number"), F.max(number).alias("max_number"),
        F.min("moment").alias("min_time"), F.max("moment").alias("max_time"))
    columns = table.sparkSession.createDataFrame([(name,) for name in table.columns], "column_name string")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("rows", "nulls", "nans", "distinct_values")]
    return columns.join(found, "column_name", "left").select("column_name", *counts, "min_number", "max_number", "min_time", "max_time")

"""Numeric expressions: missing-value handling, exact rounded means and the sigmoid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Measures are summed as decimals with 12 digits after the point, so sums are the same for
# any split into tasks, files or micro-batches. A finite value of 10^26 or more does not fit
# and stops the job; infinities are summed beside the finite values.
EXACT = "decimal(38,12)"


def nan_to_null(c: Column) -> Column:
    """NaN (how pandas and some producers write a missing number) becomes null."""
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def exact_total(c: Column) -> Column:
    """Aggregate: sum of the non-null, non-NaN values, as (finite, infinite)."""
    v = nan_to_null(c)
    endless = F.abs(v) == F.lit(float("inf"))
    return F.struct(F.sum(F.when(~endless, v).cast(EXACT)).cast(EXACT).alias("finite"),
                    F.sum(F.when(endless, v)).alias("infinite"))


def merged_total(name: str) -> Column:
    """Aggregate: the sum of stored totals."""
    return F.struct(F.sum(f"{name}.finite").cast(EXACT).alias("finite"), F.sum(f"{name}.infinite").alias("infinite"))


def value_count(c: Column) -> Column:
    """Aggregate: number of non-null, non-NaN values."""
    return F.count(nan_to_null(c))


def mean_from_parts(total: Column, count: Column, digits: int = 3) -> Column:
    """Mean from a total and a count, rounded half away from zero.

    A zero count gives null. With infinite values the mean is infinite, or NaN if they
    have both signs.
    """
    n = F.when(count > 0, count).cast("decimal(20,0)")
    return F.coalesce(total["infinite"], F.round(total["finite"] / n, digits).cast("double"))


def rounded_mean(c: Column, digits: int = 3) -> Column:
    """Aggregate: exact mean of the non-null, non-NaN values, rounded half up."""
    return mean_from_parts(exact_total(c), value_count(c), digits)


def sigmoid(x: Column) -> Column:
    """Overflow-safe logistic function: finite in [0, 1] for any finite score."""
    e = F.exp(-F.abs(x))
    return F.when(x >= 0, F.lit(1.0) / (F.lit(1.0) + e)).otherwise(e / (F.lit(1.0) + e))

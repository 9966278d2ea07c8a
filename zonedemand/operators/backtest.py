"""Demand models judged month by month, each trained on the trips before its month only.

The trips are read once, into one count per zone, hour, weekday and dated month. Every training
and test table follows from these counts, which grow with zones and months, not with trips.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonedemand.functions import weekend_flag
from zonedemand.operators.demand import CELL, label_cells, valid_cell_rows
from zonedemand.operators.evaluation import classification_metrics, exact_auc
from zonedemand.operators.training import fit, predict
from zonedemand.operators.trips import TAXI, TripColumns

RESULT = ("month_start date, train_rows long, test_rows long, high_rows long, accuracy double, f1 double, auc double, "
          "guess_accuracy double, guess_f1 double")
#: Months whose models are fitted at the same time; a fit is many short jobs that leave most cores idle.
PARALLEL = 5
SLOT = ("PULocationID", "hour", "day_of_week")


def months_between(first: dt.date, last: dt.date) -> list[dt.date]:
    """The first days of all calendar months from the one of ``first`` to the one of ``last``."""
    numbers = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [dt.date(n // 12, n % 12 + 1, 1) for n in numbers]


def dated_counts(trips: DataFrame, cols: TripColumns = TAXI) -> DataFrame:
    """Valid trips per cell and the first day of their month."""
    month_start = F.trunc(F.to_date(F.col(cols.pickup)), "month")
    return valid_cell_rows(trips, cols, measures=False).groupBy(*CELL, month_start.alias("month_start")).agg(F.count(F.lit(1)).alias("trips"))


def _labelled(counts: DataFrame) -> DataFrame:
    """The labelled cells of some months' counts; years merge."""
    cells = counts.groupBy(*CELL).agg(F.sum("trips").alias("ride_count"))
    return label_cells(cells.withColumn("is_weekend", weekend_flag(F.col("day_of_week"))))


def _judge_month(counts: DataFrame, month: dt.date) -> tuple | None:
    """One month's row of the backtest, or None when it has no trips."""
    start = F.col("month_start")
    before = _labelled(counts.where(start == F.add_months(F.lit(month), -1))).select(*SLOT, F.col("label").alias("guess"))
    test = _labelled(counts.where(start == F.lit(month))).join(before, list(SLOT), "left").fillna(0.0, ["guess"]).persist(StorageLevel.MEMORY_AND_DISK)
    train = _labelled(counts.where(start < F.lit(month))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        test_rows, high_rows = test.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1.0)).first()
        if not test_rows:
            return None
        train_rows = train.count()
        accuracy = f1 = auc = None
        if train_rows:
            scored = predict(fit(train, "logistic_regression"), test)
            accuracy, f1 = classification_metrics(scored).select("accuracy", "f1").first()
            auc = exact_auc(scored)
        guess = classification_metrics(test, prediction="guess").select("accuracy", "f1").first()
        return month, train_rows, test_rows, high_rows, accuracy, f1, auc, *guess
    finally:
        train.unpersist()
        test.unpersist()


def backtest_months(trips: DataFrame, first_month: dt.date, last_month: dt.date, cols: TripColumns = TAXI) -> DataFrame:
    """Per month with trips: how well a model of all earlier trips predicts its labels, next to a plain guess.

    The guess is the label that the same zone, hour and weekday had in the month before alone, LOW if
    it had no trips. A month without any earlier trips has no model, so its model columns are null.
    """
    counts = dated_counts(trips, cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts.count()
        judge = inheritable_thread_target(trips.sparkSession)(lambda month: _judge_month(counts, month))
        with ThreadPoolExecutor(PARALLEL) as pool:
            rows = [row for row in pool.map(judge, months_between(first_month, last_month)) if row]
    finally:
        counts.unpersist()
    return trips.sparkSession.createDataFrame(rows, RESULT)

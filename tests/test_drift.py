"""Model drift: hand-checked disagreement counts, and chunked scoring equal to one pass."""

from __future__ import annotations

from zonedemand.operators import drift
from zonedemand.operators.scoring import LinearModel

FEATURES = ("PULocationID", "hour", "day_of_week", "month", "is_weekend")


def _cells(spark):
    # zone, hour, day_of_week, month, is_weekend, label
    rows = [(1, 8, 2, 1, 0, 1.0), (1, 20, 2, 1, 0, 0.0), (2, 8, 7, 3, 1, 1.0), (2, 3, 1, 3, 1, 0.0)]
    return spark.createDataFrame(
        rows, "PULocationID int, hour int, day_of_week int, month int, is_weekend int, label double")


def test_hand_checked_models(spark):
    always_high = LinearModel(1, FEATURES, (0.0, 0.0, 0.0, 0.0, 0.0), 5.0, 0.5)
    # HIGH before noon: score = 6 - 0.5 * hour crosses 0 at hour 12, so the LOW cell at 03:00 disagrees.
    morning = LinearModel(2, FEATURES, (0.0, -0.5, 0.0, 0.0, 0.0), 6.0, None)
    got = {r["model_id"]: tuple(r) for r in drift.model_drift(_cells(spark), [always_high, morning]).collect()}
    assert got[1] == (1, 4, 2, 0.5, 4, 2)
    assert got[2] == (2, 4, 1, 0.25, 3, 2)


def test_chunks_give_every_model_its_row(spark):
    models = [LinearModel(i, FEATURES, (0.01 * i, -0.1, 0.05, 0.0, 0.2), -0.3 + 0.1 * i, 0.5) for i in range(1, 8)]
    cells = _cells(spark)
    one_pass = sorted(tuple(r) for r in drift.model_drift(cells, models).collect())
    chunked = sorted(tuple(r) for r in drift.model_drift(cells, models, chunk_size=2).collect())
    assert len(one_pass) == 7
    assert chunked == one_pass


def test_no_models_gives_no_rows(spark):
    out = drift.model_drift(_cells(spark), [])
    assert out.columns == list(drift.DRIFT_COLUMNS)
    assert out.count() == 0

"""Model drift: how far each stored model's answers have moved from the current labels.

For every stored model that can score, the current labelled cells (rebuilt from the
trips) are scored and the share of cells whose predicted class differs from the
freshly computed HIGH/LOW label is reported. A rising share says the model no longer
matches demand and is due for retraining.

Plan shape: each model becomes a column expression with its coefficients as
literals, so no cells-by-models pairing is built. One global aggregate per chunk of
models counts, for every model of the chunk, its disagreements and HIGH answers in a
single pass over the cells; the chunks' one-row results are unioned (the cell table's
shuffle is reused across chunks). Only the model registry's coefficient rows reach
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonedemand.operators.scoring import LinearModel, feature_values, is_scorable, usable_model

DRIFT_COLUMNS = ("model_id", "cells", "disagreeing", "drift_share", "predicted_high", "labelled_high")

_MODEL_FIELDS = ("model_id", "features", "coefficients", "intercept", "threshold")


def scorable_models(models: DataFrame) -> list[LinearModel]:
    """Every stored model that can score, in model id order."""
    rows = models.where(is_scorable()).select(*_MODEL_FIELDS).orderBy("model_id").collect()
    return [m for m in (usable_model(r) for r in rows) if m is not None]


def _chunk_drift(cells: DataFrame, chunk: list[LinearModel]) -> DataFrame:
    values = feature_values()
    labelled_high = F.col("label") == F.lit(1.0)
    aggs = [F.count(F.lit(1)).alias("cells"), F.count_if(labelled_high).alias("labelled_high")]
    for i, model in enumerate(chunk):
        high = model.probability(values) >= F.lit(model.cut)
        aggs.append(F.count_if(high != labelled_high).alias(f"_d{i}"))
        aggs.append(F.count_if(high).alias(f"_h{i}"))
    one_row = cells.agg(*aggs)
    per_model = F.explode(F.array(*[
        F.struct(F.lit(m.model_id).cast("long").alias("model_id"), F.col(f"_d{i}").alias("disagreeing"),
                 F.col(f"_h{i}").alias("predicted_high"))
        for i, m in enumerate(chunk)
    ])).alias("m")
    return one_row.select("cells", "labelled_high", per_model).select(
        "m.model_id", "cells", "m.disagreeing",
        F.when(F.col("cells") > 0, F.col("m.disagreeing") / F.col("cells")).alias("drift_share"),
        "m.predicted_high", "labelled_high",
    )


def model_drift(cells: DataFrame, models: list[LinearModel], chunk_size: int = 32) -> DataFrame:
    """Per model: cells scored, cells whose class differs from the label, and that share.

    ``cells`` needs the five features and ``label`` (1.0 for HIGH). ``predicted_high``
    and ``labelled_high`` count HIGH answers and HIGH labels. A model whose predictions
    all disagree has share 1.0; with no cells the share is null. Models are scored in
    chunks of ``chunk_size`` columns per pass; every model gets its row.
    """
    if not models:
        return cells.select(
            F.lit(None).cast("long").alias("model_id"), F.lit(0).cast("long").alias("cells"),
            F.lit(0).cast("long").alias("disagreeing"), F.lit(None).cast("double").alias("drift_share"),
            F.lit(0).cast("long").alias("predicted_high"), F.lit(0).cast("long").alias("labelled_high"),
        ).where(F.lit(False))
    parts = [_chunk_drift(cells, models[i:i + chunk_size]) for i in range(0, len(models), chunk_size)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*DRIFT_COLUMNS)

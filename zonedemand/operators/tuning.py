"""The decision threshold that serves each stored model best on the current labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonedemand.operators.evaluation import weighted_metrics
from zonedemand.operators.scoring import LinearModel, feature_values

CUTS = 100
_TUNED = "model_id long, threshold double, f1 double, best_threshold double, best_f1 double"


def _scored_bins(cells: DataFrame, models: list[LinearModel]) -> DataFrame:
    """Labels counted per model, by how many hundredths a probability reaches and whether it reaches the model's threshold.

    The number of rows depends on the number of models alone.
    """
    scores = [F.struct(F.lit(m.model_id).cast("long").alias("model_id"), F.lit(m.cut).alias("threshold"),
                       F.nanvl(m.probability(feature_values()), F.lit(1.0)).alias("p")) for m in models]  # NaN is above all cuts, as in comparisons
    rows = cells.select(F.explode(F.array(*scores)).alias("s"), (F.col("label") == 1.0).alias("high")).select("s.*", "high")
    near = F.floor(F.col("p") * CUTS)
    reached = near + F.when(F.col("p") >= (near + 1) / CUTS, 1).when(F.col("p") < near / CUTS, -1).otherwise(0)
    return rows.groupBy("model_id", "threshold", reached.cast("int").alias("reached"), (F.col("p") >= F.col("threshold")).alias("own")).agg(
        F.count_if("high").alias("high"), F.count_if(~F.col("high")).alias("low"))


def _own_counts(bins: DataFrame) -> DataFrame:
    """Per model: what it predicts HIGH at its own threshold, rightly and wrongly, and all HIGH and LOW labels."""
    reached = lambda name: F.sum(F.when(F.col("own"), F.col(name)).otherwise(0))
    return bins.groupBy("model_id", "threshold").agg(
        reached("high").alias("tp"), reached("low").alias("fp"), F.sum("high").alias("high"), F.sum("low").alias("low"))


def _f1(counts: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    full = counts.withColumns({"fn": F.col("high") - F.col("tp"), "tn": F.col("low") - F.col("fp")})
    return weighted_metrics(full, keep).select(*keep, "f1")


def models_f1(cells: DataFrame, models: list[LinearModel]) -> dict[int, float]:
    """The F1 of each model at its own threshold, from one pass over labelled cells; empty without cells."""
    return dict(map(tuple, _f1(_own_counts(_scored_bins(cells, models)), ("model_id",)).collect())) if models else {}


def tune_thresholds(cells: DataFrame, models: list[LinearModel]) -> DataFrame:
    """Per model: its threshold and the F1 there, and of 0.01 ... 0.99 and its own the cut with the highest F1.

    Equal F1 goes to the model's own threshold, then to the smallest cut. All models are
    scored in one pass; what each cut predicts follows from running sums over the bins.
    Without cells or models there are no rows.
    """
    if not models:
        return cells.sparkSession.createDataFrame([], _TUNED)
    bins, model = _scored_bins(cells, models), ["model_id", "threshold"]
    steps = bins.select(*model).distinct().select(*model, F.explode(F.sequence(F.lit(0), F.lit(CUTS))).alias("reached"))
    filled = bins.select(*model, "reached", "high", "low").unionByName(steps.withColumns({"high": F.lit(0).cast("long"), "low": F.lit(0).cast("long")}))
    summed = filled.groupBy(*model, "reached").agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
    # Predicted HIGH at a cut: all cells that reach it.
    reaching = Window.partitionBy(*model).orderBy(F.col("reached").desc())
    everything = Window.partitionBy(*model)
    grid = summed.select(
        *model, F.lit(False).alias("own"), "reached", (F.col("reached") / CUTS).alias("cut"), F.sum("high").over(reaching).alias("tp"),
        F.sum("low").over(reaching).alias("fp"), F.sum("high").over(everything).alias("high"), F.sum("low").over(everything).alias("low")
    ).where(F.col("reached").between(1, CUTS - 1)).drop("reached")
    own = _own_counts(bins).withColumns({"own": F.lit(True), "cut": F.col("threshold")})
    cuts = _f1(grid.unionByName(own), (*model, "own", "cut"))
    best = F.min(F.struct((-F.col("f1")).alias("loss"), (~F.col("own")).alias("other"), "cut"))
    return cuts.groupBy(*model).agg(F.max(F.when(F.col("own"), F.col("f1"))).alias("f1"), best.alias("best")).select(
        *model, "f1", F.col("best.cut").alias("best_threshold"), (-F.col("best.loss")).alias("best_f1"))

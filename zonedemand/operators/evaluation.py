"""Classification metrics for HIGH/LOW demand predictions.

Accuracy and the class-weighted precision, recall and F1 all come from one confusion
aggregate (four conditional counts, one pass with map-side combining). AUC is exact:
rows are grouped by score, and the share of (positive, negative) pairs ranked
correctly, ties counting one half, is read off the grouped scores by MLlib's
distributed binary-classification metrics with no binning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

METRICS = ("accuracy", "weightedPrecision", "weightedRecall", "f1")


def confusion_counts(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: true/false positive/negative counts for the binary labels 1.0/0.0."""
    y, p = F.col(label), F.col(prediction)
    return predictions.agg(
        F.count_if((y == 1.0) & (p == 1.0)).alias("tp"),
        F.count_if((y == 1.0) & (p != 1.0)).alias("fn"),
        F.count_if((y != 1.0) & (p == 1.0)).alias("fp"),
        F.count_if((y != 1.0) & (p != 1.0)).alias("tn"),
    )


def weighted_metrics(confusion: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accuracy and class-weighted precision, recall and F1 from each row of confusion counts.

    The columns named in ``keep`` stay beside them.

    Classes are the label values present; a class never predicted has precision 0,
    and F1 is 0 when precision + recall is 0. All null when there are no rows.
    """
    tp, fn, fp, tn = (F.col(c).cast("double") for c in ("tp", "fn", "fp", "tn"))
    total = tp + fn + fp + tn
    n = F.when(total > 0, total)
    # class 1.0: labelled tp + fn, predicted tp + fp; class 0.0: labelled tn + fp, predicted tn + fn
    classes = ((tp, tp + fn, tp + fp), (tn, tn + fp, tn + fn))
    wp = wr = wf = F.lit(0.0)
    for hit, labelled, predicted in classes:
        share = labelled / n
        prec = F.when(predicted > 0, hit / predicted).otherwise(F.lit(0.0))
        rec = F.when(labelled > 0, hit / labelled).otherwise(F.lit(0.0))
        f1 = F.when(prec + rec > 0, F.lit(2.0) * prec * rec / (prec + rec)).otherwise(F.lit(0.0))
        present = labelled > 0
        wp = wp + F.when(present, share * prec).otherwise(F.lit(0.0))
        wr = wr + F.when(present, share * rec).otherwise(F.lit(0.0))
        wf = wf + F.when(present, share * f1).otherwise(F.lit(0.0))
    return confusion.select(
        *keep,
        ((tp + tn) / n).alias("accuracy"),
        F.when(n.isNotNull(), wp).alias("weightedPrecision"),
        F.when(n.isNotNull(), wr).alias("weightedRecall"),
        F.when(n.isNotNull(), wf).alias("f1"),
    )


def classification_metrics(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row of accuracy, weightedPrecision, weightedRecall and f1."""
    return weighted_metrics(confusion_counts(predictions, label, prediction))


def exact_auc(predictions: DataFrame, label: str = "label", score: str = "probability") -> float | None:
    """Exact area under the ROC curve, ties counting one half; None for fewer than two classes.

    The evaluator groups rows by score and sorts the distinct scores in a distributed
    job; only the resulting number comes back to the driver.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = predictions.select(F.col(label).cast("double").alias("label"), F.col(score).cast("double").alias("raw"))
    classes = scored.agg(F.count_if(F.col("label") == 1.0).alias("pos"),
                         F.count_if(F.col("label") != 1.0).alias("neg")).collect()[0]
    if not classes["pos"] or not classes["neg"]:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label",
                                              metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(scored))


def auc_frame(spark: SparkSession, auc: float | None) -> DataFrame:
    """A one-row frame holding an AUC value (null when undefined)."""
    return spark.createDataFrame([(auc,)], StructType([StructField("auc", DoubleType(), True)]))


def auc_table(predictions: DataFrame, label: str = "label", score: str = "probability") -> DataFrame:
    """One row holding the exact AUC of ``predictions`` (null for fewer than two classes)."""
    return auc_frame(predictions.sparkSession, exact_auc(predictions, label, score))

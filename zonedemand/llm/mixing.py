"""Mix sources to target weights by repeating or thinning out their documents.

The words of each source are summed, targets are derived from weights and a limit on
repetition, and each document is taken floor(rate) times, where rate is its source's
target over its size, plus once more with a probability equal to the fraction. That
draw is a hash of the document's id, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonedemand.llm.components import checked, cut

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: int = 3) -> DataFrame:
    """(source, source_size, target) from (source, size).

    Sources in code-point order, null last, take the weights in turn, over and over, and
    share the sum of all sizes in proportion. A target stops at ``most`` times its
    source's size and what exceeds that is shared among the others by weight, until no
    target is above its limit. That leaves target = min(limit, level * weight) for one
    level, which running sums over the sources, ordered by limit over weight, give.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    ranked = (totals.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn))
              .withColumn("limit", (F.col("source_size") * most).cast("double"))
              .withColumn("ratio", F.col("limit") / F.col("weight")))
    order = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("level", level)
    final = F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.least("limit", final * F.col("weight")).alias("target"))


def with_copies(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 7) -> DataFrame:
    """documents with size, source_size, target and copies: how often the mix takes each row.

    documents has doc_id, text and source; columns with the added names are replaced.
    Size is the number of words. A null text has size 0, a null source is a source of its
    own, and rows with equal doc_id in a source are taken equally often. A source
    without words has target 0 and no copies.
    """
    documents = documents.drop("size", "source_size", "target", "copies").withColumn("size", word_count(F.col("text")))
    targets = cut(source_targets(documents.select("source", "size"), weights, most)).withColumnRenamed("source", "of_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / F.lit(float(1 << 53))
    return (documents.join(checked(targets), documents["source"].eqNullSafe(F.col("of_source"))).drop("of_source")
            .withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")))


def mix(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 7) -> DataFrame:
    """The mixed documents, each row as often as ``with_copies`` tells, with the columns of ``documents``."""
    rows = documents.select(F.struct("*").alias("row"), "doc_id", "text", "source")
    taken = with_copies(rows, weights, most, seed).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")

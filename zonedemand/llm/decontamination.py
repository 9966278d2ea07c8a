"""Find benchmark items inside documents by the containment of their word shingles.

An item is contained when a document has at least a given share of its distinct
shingles. Each item keeps a MinHash sketch: its smallest shingle hashes, one more than a
containing document can lack, so such a document always has one of them. Items are
partitioned by size. Each size class has the largest hash of its sketches, and a document
is searched only for hashes up to the largest of the classes that fit into it. What
shares a hash is verified on the exact shingle sets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonedemand.llm.components import cut

#: Shingles of the items that are broadcast at once (8 bytes each); more items take more passes.
PASS_SHINGLES = 2_000_000


def shingle_hashes(text: Column, size: int) -> Column:
    """Hashes of every run of ``size`` lower-cased words; none for a null or shorter text."""
    words = F.array_remove(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), "")
    # The word list is bound to a name, so that it is made once for a text.
    runs = F.transform(F.array(words), lambda w: F.when(F.size(w) >= size, F.transform(
        F.sequence(F.lit(1), F.size(w) - size + 1), lambda i: F.xxhash64(F.slice(w, i, size)))))
    return F.coalesce(runs[0], F.array().cast("array<bigint>"))


def contained_items(documents: DataFrame, items: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, n_shingles, n_shared) for each item that a document contains.

    documents has doc_id and text, items item_id and text. n_shingles counts the item's
    distinct shingles, n_shared those that the document has, at least ``percent`` in a
    hundred. Null texts, and items of fewer than ``shingle`` words, match nothing. Rows
    that share a doc_id or item_id give one row, with the best match.
    """
    sets = items.select("item_id", F.array_sort(F.array_distinct(shingle_hashes(F.col("text"), shingle))).alias("item")).where("size(item) > 0")
    sets = cut(sets.withColumn("n", F.size("item"))).withColumn("number", F.monotonically_increasing_id())
    sketches = (sets.withColumn("sketch", F.slice("item", 1, F.expr(f"n - ceil(n * {percent} / 100) + 1").cast("int")))
                .withColumn("class", F.floor(F.log2("n"))))
    classes = sketches.groupBy("class").agg(F.min("n").alias("least"), F.max(F.element_at("sketch", -1)).alias("bound"),
                                            F.sum("n").alias("shingles")).collect()  # one row for each power of two
    if not classes:
        return documents.join(items, F.lit(False)).select("doc_id", "item_id", F.lit(0).alias("n_shingles"), F.lit(0).alias("n_shared"))
    nothing = F.lit(-(1 << 63))
    reach = F.greatest(nothing, *(F.when(F.size("shingles") * 100 >= c["least"] * percent, F.lit(c["bound"])).otherwise(nothing) for c in classes))
    texts = documents.select("doc_id", shingle_hashes(F.col("text"), shingle).alias("shingles"))
    searched = texts.withColumn("reach", reach).select("doc_id", "shingles", "reach", F.explode("shingles").alias("hash")).where("hash <= reach")
    passes = -(-sum(c["shingles"] for c in classes) // PASS_SHINGLES)
    found = []
    for k in range(passes):
        part = sketches.where(F.pmod(F.xxhash64("number"), F.lit(passes)) == k)
        # Sketches go without their items, so an item's shingles are broadcast once however long it is.
        hits = searched.join(F.broadcast(part.select("number", F.explode("sketch").alias("hash"))), "hash")
        shared = F.size(F.array_intersect("item", "shingles"))
        found.append(hits.join(F.broadcast(part.select("number", "item_id", "item", "n")), "number").select("doc_id", "item_id", "n", shared.alias("shared"))
                     .where(F.col("shared") * 100 >= F.col("n") * percent))
    return (reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("shared", "n")).alias("best")).select("doc_id", "item_id", F.col("best.n").alias("n_shingles"), F.col("best.shared").alias("n_shared")))


def without_items(documents: DataFrame, items: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The documents that contain no item; rows without doc_id stay."""
    hit = contained_items(documents, items, shingle, percent).select("doc_id").distinct()
    return documents.join(hit, "doc_id", "left_anti")

"""Connected components of a link table, as rounds of joins and aggregates."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonedemand.session import run_folder, shared_root


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Spark deletes the shuffle files of queries planned and run in here as soon as each ends.

    By default they stay until the driver collects garbage, which in a job of many steps
    fills the executors' disks. What a step returns is stored, so nothing needs them again.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def cut(table: DataFrame) -> DataFrame:
    """The table with its lineage cut by a reliable checkpoint in the shared folder."""
    shared_root(table.sparkSession)
    with _shuffles_freed(table.sparkSession):
        return table.select("*").checkpoint()  # the selection is planned under the setting


def written(table: DataFrame, name: str) -> DataFrame:
    """The table, written to a new folder below the shared one and read again.

    For large tables: the files are columnar and compressed, which checkpoints are not.
    They stay until the shared folder is cleared.
    """
    path = run_folder(table.sparkSession, name)
    with _shuffles_freed(table.sparkSession):
        table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node reachable.

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones. Links become stars
    around the smallest node after a number of rounds that grows with the logarithm of
    the links. Null ends and links of a node with itself are ignored.
    """
    edges = cut(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .where("a > b").distinct())
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        edges = cut(small)
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free digest of the links."""
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), digest).first())


def checked(table: DataFrame, most: int = 100_000) -> DataFrame:
    """The table, marked for broadcasting if it has at most ``most`` (short) rows.

    A larger one is joined as Spark sees fit. Pass a table whose lineage is cut, as it is
    counted first.
    """
    return F.broadcast(table) if table.limit(most + 1).count() <= most else table

"""Approximate nearest neighbours by cosine, from one small-world graph for each shard.

Vectors are dealt into shards at random. Each shard gets a hierarchical navigable small-world
graph: the lowest layer holds all its vectors, each higher one a sixteenth of those below. A
search enters at the top and keeps the best vectors found in one layer as its entries into
the next. The graph is stored as flat arrays: one row of neighbour numbers for each vector.

A shard is bounded, so its neighbours are found by matrix products when the graph is built.
Of the near vectors, those that lie in different directions are linked first. Each vector
is also linked from some near ones that came before it, so every one can be reached.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonedemand.llm.components import checked, written

#: Most vectors and components of a shard, and queries that are searched together.
SHARD, COMPONENTS, QUERIES = 8_192, 1 << 23, 8_192
#: A layer has one vector for so many of the layer below.
THINNING = 16
#: Near vectors that are considered, links chosen from them, and room for links from vectors that came before.
CONSIDERED, LINKS, ROOM, BACK = 64, 24, 16, 4
#: Vectors that a search keeps in the lowest layer and in those above, and queries in one array.
BEAM, UPPER_BEAM, BATCH = 128, 8, 256


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _largest(scores: np.ndarray, count: int) -> np.ndarray:
    """Columns of the ``count`` largest scores in each row, largest first."""
    count = min(count, scores.shape[1])
    found = np.argpartition(scores, scores.shape[1] - count, axis=1)[:, scores.shape[1] - count:]
    return np.take_along_axis(found, np.argsort(-np.take_along_axis(scores, found, 1), axis=1, kind="stable"), 1)


def _spread(vectors: np.ndarray, near: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """The links of each vector: first near ones that are closer to it than to those already chosen, then the nearest others."""
    between = vectors[near] @ vectors[near].transpose(0, 2, 1)
    chosen = np.zeros(near.shape, dtype=bool)
    for k in range(near.shape[1]):
        chosen[:, k] = ~(chosen[:, :k] & (between[:, k, :k] > scores[:, k, None])).any(axis=1)
    order = np.argsort(~chosen, axis=1, kind="stable")[:, :LINKS]
    return np.take_along_axis(near, order, 1)


def _layer(vectors: np.ndarray) -> np.ndarray:
    """Neighbour numbers of each vector, -1 where there are fewer."""
    count = len(vectors)
    links = np.full((count, LINKS + ROOM), -1, dtype=np.int32)
    room = np.full(count, ROOM)
    if count == 1:
        return links
    for start in range(0, count, BATCH):
        rows = np.arange(start, min(count, start + BATCH))
        scores = vectors[rows] @ vectors.T
        scores[rows - start, rows] = -np.inf
        near = _largest(scores, min(CONSIDERED, count - 1))
        chosen = _spread(vectors, near, np.take_along_axis(scores, near, 1))
        links[rows, :chosen.shape[1]] = chosen
        scores[np.arange(count) >= rows[:, None]] = -np.inf
        for row, others, before in zip(rows.tolist(), near.tolist(), _largest(scores, 1)[:, 0].tolist()):
            free = [k for k in others if room[k]][:BACK]
            if row and min(free, default=row) >= row:
                free.append(before if room[before] else int(np.flatnonzero(room[:row])[-1]))
            for k in free:
                links[k, LINKS + ROOM - room[k]] = row
                room[k] -= 1
    links.sort(axis=1)
    links[:, 1:][links[:, 1:] == links[:, :-1]] = -1
    return links


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """The layers of unit vectors in random order, lowest first; each holds the first vectors of the one below."""
    layers, count = [], len(vectors)
    while True:
        layers.append(_layer(vectors[:count]))
        if count <= CONSIDERED:
            return layers
        count = -(-count // THINNING)


def _walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of the best vectors that each query finds in a layer, best first; -1 where there are fewer."""
    count, every = len(links), np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), count + 1), dtype=bool)
    seen[:, -1] = True  # number -1 stands for no vector
    seen[every, entries] = True
    found = np.full((len(queries), max(beam, entries.shape[1])), -1)
    found[:, :entries.shape[1]] = entries
    scores = np.where(found >= 0, np.einsum("qkd,qd->qk", vectors[found], queries), -np.inf)
    fresh = found >= 0
    while len(rows := np.flatnonzero(fresh.any(axis=1))):
        at = np.where(fresh[rows], scores[rows], -np.inf).argmax(axis=1)
        fresh[rows, at] = False
        near = links[found[rows, at]]
        new = ~seen[rows[:, None], near]
        seen[rows[:, None], near] = True
        more = np.where(new, np.einsum("qkd,qd->qk", vectors[near], queries[rows]), -np.inf)
        merged = np.concatenate([scores[rows], more], axis=1)
        best = np.argpartition(merged, merged.shape[1] - found.shape[1], axis=1)[:, -found.shape[1]:]
        take = lambda old, added: np.take_along_axis(np.concatenate([old[rows], added], axis=1), best, 1)
        found[rows], fresh[rows], scores[rows] = take(found, near), take(fresh, new), np.take_along_axis(merged, best, 1)
    order = np.argsort(-scores, axis=1, kind="stable")[:, :beam]
    scores = np.take_along_axis(scores, order, 1)
    return np.where(scores > -np.inf, np.take_along_axis(found, order, 1), -1), scores


def search_graph(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, count: int) -> np.ndarray:
    """Numbers of the nearest vectors found for each query, -1 where there are fewer."""
    found = []
    for start in range(0, len(queries), BATCH):
        part = queries[start:start + BATCH]
        entries = np.zeros((len(part), 1), dtype=np.int64)
        for links in reversed(layers[1:]):
            entries = _walk(vectors, links, part, entries, UPPER_BEAM)[0]
        found.append(_walk(vectors, layers[0], part, entries, max(BEAM, count))[0][:, :count])
    return np.concatenate(found)


def _matrix(column: pa.ChunkedArray, length: int) -> np.ndarray:
    return _unit(column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length))


_INDEX = "length int, shard int, ids array<array<long>>, vectors binary, layers array<binary>"
_FOUND = "query_id long, vec_id long, score double"


def _build(key: tuple, table: pa.Table) -> pa.Table:
    table = table.sort_by("turn")
    vectors = _matrix(table["embedding"], key[0].as_py())
    layers = [links.tobytes() for links in build_graph(vectors.astype(np.float32))]
    schema = pa.schema([("length", pa.int32()), ("shard", pa.int32()), ("ids", pa.list_(pa.list_(pa.int64()))), ("vectors", pa.binary()), ("layers", pa.list_(pa.binary()))])
    return pa.table([[key[0].as_py()], [key[1].as_py()], [table["ids"].to_pylist()], [vectors.tobytes()], [layers]], schema=schema)


def _sound(embeddings: DataFrame) -> DataFrame:
    """Rows with an id and a direction, and how many components they have."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    return embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("embedding"), F.size("embedding").alias("length")).where(
        finite & F.col("vec_id").isNotNull())


def build_index(embeddings: DataFrame, most: int = 5) -> DataFrame:
    """One row for each shard: its vectors, their ids and the graph, for searches of up to ``most`` neighbours.

    Equal vectors are one node of a graph. It names only their smallest ids, one more than a
    search can return, so a vector with very many copies stays small and no answer is lost.
    """
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = _sound(embeddings).withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= most + 1).groupBy("embedding", "length").agg(
        F.array_sort(F.collect_set("vec_id")).alias("ids"))
    nodes = written(nodes, "vectors")
    most_vectors = F.greatest(F.lit(1), F.least(F.lit(SHARD), F.expr(f"{COMPONENTS} div length")))
    shards = written(nodes.groupBy("length").agg(F.ceil(F.count("*") / most_vectors).alias("shards")), "lengths")
    dealt = nodes.join(checked(shards), "length").select(
        "length", F.pmod(F.xxhash64(F.col("ids")[0]), "shards").cast("int").alias("shard"), "embedding", "ids", F.xxhash64(F.lit(1), F.col("ids")[0]).alias("turn"))
    return written(dealt.groupBy("length", "shard").applyInArrow(_build, _INDEX), "graphs")


def search_index(index: DataFrame, queries: DataFrame, count: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest vectors that the graphs give for each query.

    Every query meets every shard of its length, in blocks of queries, and the best results
    of all shards are kept.
    """
    queries = _sound(queries).distinct()
    blocks = queries.count() // QUERIES + 1
    shards = written(index.groupBy("length").agg(F.max("shard").alias("last")), "shards")
    asked = queries.join(checked(shards), "length").select(
        "length", F.explode(F.sequence(F.lit(0), "last")).alias("shard"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), "vec_id", "embedding")
    offered = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def run(graph: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(graph) or not len(asked):
            return schema.empty_table()
        length, ids = graph["length"][0].as_py(), graph["ids"][0].as_py()
        vectors = np.frombuffer(graph["vectors"][0].as_py()).reshape(-1, length)
        layers = [np.frombuffer(x, dtype=np.int32).reshape(-1, LINKS + ROOM) for x in graph["layers"][0].as_py()]
        wanted, own = _matrix(asked["embedding"], length), asked["vec_id"].to_pylist()
        # One more than asked for, as a query can find itself.
        found = search_graph(vectors.astype(np.float32), layers, wanted.astype(np.float32), count + 1)
        scores = np.einsum("qkd,qd->qk", vectors[found], wanted)
        rows = [(query, vec, score) for query, near, values in zip(own, found.tolist(), scores.tolist())
                for node, score in zip(near, values) if node >= 0 for vec in ids[node] if vec != query]
        return pa.table(list(zip(*rows)), schema=schema) if rows else schema.empty_table()

    key = ("length", "shard", "block")
    found = offered.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(run, _FOUND)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(embeddings: DataFrame, queries: DataFrame, count: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``count`` vectors with the largest cosine found.

    Both tables have an integer vec_id and embedding; other columns are ignored. A query
    doesn't find rows with its own vec_id. Equal scores go to the smaller vec_id, and score is
    the cosine in double precision. Rows without vec_id and vectors that are null, empty, zero
    or hold a null or non-finite component take no part; vectors of different lengths don't
    meet. Repeated rows count once, and an id with several vectors counts by its best one. A
    query gets fewer rows if there are fewer candidates, and none if there are none.
    """
    return search_index(build_index(embeddings, count), queries, count)

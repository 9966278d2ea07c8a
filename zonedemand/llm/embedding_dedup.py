"""Link vectors within a cosine distance, as an exact metric range join.

On unit vectors a cosine bound is a bound e on Euclidean distance. Pivots divide the
vectors into cells by the nearest one. If x lies in the cell of p and a partner within e
in that of q, the triangle inequality keeps x within e of the plane between p and q, so x
is copied to the cell of q only then. After that each cell is joined on its own. A large
cell is divided into blocks, and each pair of blocks is compared by matrix products, a
strip at a time. Where vectors form no clusters, planes rule out little, and the number of
products grows with the square of the table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonedemand.llm.components import checked, connected_components, cut

#: Vectors for each pivot, most pivots, and vectors of a block.
PER_PIVOT, MOST_PIVOTS, BLOCK = 10_000, 512, 8_000

#: Vectors of a block that are compared with another block at once, and the most that single precision can be off.
STRIP, MARGIN = 256, 1e-4


def _unit(column: pd.Series) -> np.ndarray:
    vectors = np.stack(column.to_numpy()).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cells(vectors: DataFrame, pivots: np.ndarray, reach: float) -> DataFrame:
    """(vec_id, n, embedding, cell, home): each vector in its own cell and in those it can have partners in."""
    apart = np.linalg.norm(pivots[:, None] - pivots[None], axis=2)

    def run(frames):
        for frame in frames:
            if not len(frame):
                continue
            squares = np.maximum(0, 2 - 2 * _unit(frame["embedding"]) @ pivots.T)
            home = squares.argmin(axis=1)
            gap = squares - squares[np.arange(len(home)), home][:, None]
            # Of two cells, the later one compares; pivots at one place are not told apart by a plane.
            near = (gap <= 2 * reach * apart[home] + 1e-9) & (np.arange(len(pivots)) > home[:, None])
            near[np.arange(len(home)), home] = True
            rows, cells = np.nonzero(near)
            out = frame.iloc[rows].copy()
            out["cell"], out["home"] = cells, cells == home[rows]
            yield out

    return vectors.mapInPandas(run, f"{_fields(vectors)}, cell long, home boolean")


def _fields(table: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in table.schema)


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union-find: joins the sets of each a and b, where root holds a smaller or equal member for each one."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def _compare(frame: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Of one pair of blocks: for each vector its number of partners and the smallest id reached."""
    sides = [frame[frame["side"] == k] for k in (0, 1)]
    same = frame["one"].iloc[0] == frame["other"].iloc[0]
    a, b = (sides[0], sides[0]) if same else sides
    x, y = (_unit(side["embedding"]) if len(side) else np.zeros((0, 1)) for side in (a, b))
    if not len(x) or not len(y):
        return pd.DataFrame({"vec_id": [], "links": [], "least": []})
    both = a if same else pd.concat([a, b])
    ids, n, shift = both["vec_id"].to_numpy(), both["n"].to_numpy(), 0 if same else len(a)
    links, root = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
    short_x, short_y = x.astype(np.float32), y.astype(np.float32)
    for start in range(0, len(x), STRIP):
        first = start if same else 0  # each pair of one block once
        rough = short_x[start:start + STRIP] @ short_y[first:].T
        if same:
            np.fill_diagonal(rough, -1)
        # Single precision is off by less than the margin, so it tells which rows need the exact product.
        some = np.flatnonzero(rough.max(axis=1) >= cosine - MARGIN)
        if not len(some):
            continue
        rough = rough[some]
        linked, unsure = rough >= cosine, (np.abs(rough - cosine) <= MARGIN).any(axis=1)
        linked[unsure] = x[start + some[unsure]] @ y[first:].T >= cosine
        if same:
            linked &= np.arange(len(y) - first) > some[:, None]
        rows, columns = np.nonzero(linked)
        rows, columns = start + some[rows], shift + first + columns
        np.add.at(links, rows, n[columns])
        np.add.at(links, columns, n[rows])
        _join(root, rows, columns)
    least = ids.copy()
    np.minimum.at(least, root, ids)
    return pd.DataFrame({"vec_id": ids, "links": links, "least": least[root]})[links > 0]


def similar_vectors(embeddings: DataFrame, cosine: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept): groups of vectors linked by their cosine.

    embeddings has an integer vec_id and embedding; other columns are ignored. Two
    vectors link when their cosine, in double precision, is at least ``cosine``. n_links
    counts the other vectors linked directly, component_id is the smallest vec_id
    reachable and kept tells whether that is the vector's own. A vector that is null,
    empty, zero or holds a null or non-finite component links with nothing, nor do
    vectors of different lengths link. Rows that repeat a vec_id count as vectors of
    their own. A row without vec_id has a null component and is not kept.
    """
    embeddings = embeddings.select("vec_id", "embedding")
    sound = (F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("embedding", lambda x: x != 0))
    keys = {"key_a": F.when(sound, F.xxhash64("embedding")), "key_b": F.when(sound, F.xxhash64(F.lit(1), "embedding"))}
    named = embeddings.withColumns(keys)
    # Equal vectors are compared once.
    groups = cut(named.where("key_a is not null and vec_id is not null").groupBy("key_a", "key_b").agg(
        F.min("vec_id").alias("leader"), F.count("*").alias("n"), F.first("embedding").alias("embedding")))
    lengths = cut(groups.groupBy(F.size("embedding").alias("one")).agg(F.count("*").alias("vectors")))
    # Lengths that fill no more than a block need no cells and are compared together, however many there are.
    small = groups.withColumn("one", F.size("embedding")).join(lengths.where(F.col("vectors") <= BLOCK), "one").select(
        F.col("leader").cast("long").alias("vec_id"), "n", "embedding", "one", F.col("one").alias("other"), F.lit(0).alias("side"))
    found = [small.groupBy("one", "other").applyInPandas(lambda frame: _compare(frame, cosine), "vec_id long, links long, least long")]
    for (length,) in lengths.where(F.col("vectors") > BLOCK).select("one").collect():
        vectors = groups.where(F.size("embedding") == length).select(F.col("leader").cast("long").alias("vec_id"), "n", "embedding")
        count = min(MOST_PIVOTS, vectors.count() // PER_PIVOT + 1)
        pivots = _unit(vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(count).toPandas()["embedding"])
        cells = cut(_cells(vectors, pivots, float(np.sqrt(2 - 2 * cosine)) + 1e-9))
        size = lambda home: F.ceil(F.count_if(F.col("home") == F.lit(home)) / BLOCK)
        blocks = cut(cells.groupBy("cell").agg(size(True).alias("homes"), size(False).alias("guests")))  # a row for each pivot
        # Blocks of a cell's own vectors meet each other and those of its guests, which are numbered from -1 down.
        own, until = F.pmod(F.xxhash64("vec_id"), F.when(F.col("home"), F.col("homes")).otherwise(F.col("guests"))), F.col("homes") - 1
        placed = cells.join(checked(blocks), "cell").withColumn("block", F.when(F.col("home"), own).otherwise(-1 - own))
        partner = F.explode(F.sequence(F.when(F.col("home"), -F.col("guests")).otherwise(F.lit(0)), until))
        pairs = placed.where("homes > 0").select("vec_id", "n", "embedding", "cell", "block", partner.alias("partner")).select(
            "vec_id", "n", "embedding", "cell", F.greatest("block", "partner").alias("one"), F.least("block", "partner").alias("other"),
            (F.col("block") < F.col("partner")).cast("int").alias("side"))
        found.append(pairs.groupBy("cell", "one", "other").applyInPandas(
            lambda frame: _compare(frame, cosine), "vec_id long, links long, least long"))
    named = named.join(groups.drop("embedding"), ["key_a", "key_b"], "left")
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    links = cut(links)
    joined = connected_components(links.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    totals = links.groupBy("vec_id").agg(F.sum("links").alias("links")).join(joined.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    out = named.join(totals.withColumnRenamed("vec_id", "leader"), "leader", "left")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "leader", "vec_id"))
    return out.select("vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("n") - 1, F.lit(0))).cast("long").alias("n_links"),
                      component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"))

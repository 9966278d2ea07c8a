"""A Merkle tree over a dataset, and the audit of received rows against it.

Each row is a leaf. The leaves of a source are hashed in runs of 16 until one node, the
source's subroot, is left; the subroots are hashed likewise into the root. To audit a row,
its received form takes the place of its leaf: this makes a version of the tree that copies
the nodes above that leaf and shares all others.

The tree is built in aligned blocks of a few levels. A block is one small group of rows for
Spark, whatever the size of its source, and its top is a leaf of the next blocks. On the way
back each block gets the nodes beside its way to the root, so the versions of its leaves
continue above the block in the same task.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonedemand.llm.components import checked, cut
from zonedemand.operators.messages import dense_ids

#: Nodes that are hashed together.
RUN = 16


def row_digest(*columns: Column) -> Column:
    """Lower-case hex SHA-256 of a row: '-' for null, else length in UTF-8 bytes, ':' and value of each column."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class Node(NamedTuple):
    """A node and what lies below it. Nodes never change, so versions can share them."""

    digest: str
    below: tuple[Node, ...] = ()

    @classmethod
    def over(cls, below: tuple[Node, ...]) -> Node:
        return cls(_digest("".join(n.digest for n in below)), below)

    def version(self, way: list[int], digest: str) -> Node:
        """The tree with another leaf at the end of the way; only the nodes on the way are new."""
        if not way:
            return Node(digest)
        at = way[0]
        return Node.over((*self.below[:at], self.below[at].version(way[1:], digest), *self.below[at + 1:]))

    def beside(self, way: list[int]) -> list[tuple[str, str]]:
        """Digests left and right of the way, joined, from the lowest level up."""
        if not way:
            return []
        left, right = ("".join(n.digest for n in nodes) for nodes in (self.below[:way[0]], self.below[way[0] + 1:]))
        return [*self.below[way[0]].beside(way[1:]), (left, right)]


def _block(table: pa.Table, most: int) -> tuple[pa.Table, Node, list[list[int]]]:
    """A block's rows in order, its tree, and the way from the top to each row.

    The block has ``most`` levels, or fewer if the whole tree needs fewer from here on.
    """
    table = table.sort_by("pos")
    left, nodes = table["nodes"][0].as_py(), [Node(d) for d in table["digest"].to_pylist()]
    levels = next((k for k in range(most) if RUN ** k >= left), most)
    ways = [[k // RUN ** level % RUN for level in reversed(range(levels))] for k in range(len(nodes))]
    for _ in range(levels):
        nodes = [Node.over(tuple(nodes[k:k + RUN])) for k in range(0, len(nodes), RUN)]
    return table, nodes[0], ways


_NODES = "tree long, pos long, nodes long, digest string"
_WAYS = "tree long, pos long, digest string, subroot string, lefts array<string>, rights array<string>"


def _top(tree: int, pos: int, table: pa.Table, levels: int) -> pa.Table:
    nodes = -(-table["nodes"][0].as_py() // RUN ** levels)
    return pa.table({"tree": [tree], "pos": [pos], "nodes": [nodes], "digest": [_block(table, levels)[1].digest]})


def _by_block(nodes: DataFrame, levels: int):
    return nodes.withColumn("block", F.expr(f"pos div {RUN ** levels}")).groupBy("tree", "block")


def _tiers(leaves: DataFrame, most: int, levels: int) -> list[DataFrame]:
    """The leaves and the tops of each tier of blocks, up to one node for each tree; ``most`` is the largest tree's size."""
    tiers = [leaves]
    while most > 1:
        blocks = _by_block(tiers[-1].select("tree", "pos", "nodes", "digest"), levels)
        tiers.append(cut(blocks.applyInArrow(lambda key, table: _top(key[0].as_py(), key[1].as_py(), table, levels), _NODES)))
        most = -(-most // RUN ** levels)
    return tiers


def _ways(below: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """For each node of a block: what lies beside its way to the root."""
    (upper,), (table, top, ways) = above.to_pylist(), _block(below, levels)
    beside = [top.beside(way) for way in ways]
    strings = pa.list_(pa.string())
    return pa.table({
        "tree": table["tree"], "pos": table["pos"], "digest": table["digest"], "subroot": pa.array([upper["subroot"]] * len(ways), pa.string()),
        "lefts": pa.array([[x for x, _ in b] + upper["lefts"] for b in beside], strings),
        "rights": pa.array([[x for _, x in b] + upper["rights"] for b in beside], strings)})


def _audit(below: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """For each leaf: the digest of its proof, and the root of the version with its received form."""
    (upper,), (table, top, ways) = above.to_pylist(), _block(below, levels)
    further = list(zip(upper["lefts"], upper["rights"]))
    proofs, roots = [], []
    for way, leaf, received in zip(ways, table["digest"].to_pylist(), table["received"].to_pylist()):
        proofs.append(_digest("".join(chain.from_iterable(top.beside(way) + further))))
        digest = top.digest if received == leaf else top.version(way, received).digest
        for left, right in further:
            digest = _digest(left + digest + right)
        roots.append(digest)
    subroots = pa.array([upper["subroot"]] * len(ways), pa.string())
    return pa.table({"doc_id": table["doc_id"], "leaf": table["digest"], "subroot": subroots, "proof_sha256": proofs, "folded_root": roots})


def audit(rows: DataFrame, levels: int = 3) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified): every row against the tree of all rows.

    rows has doc_id, source, leaf and received: the :func:`row_digest` of a row when the tree
    was made, and of the same row as received; a null received counts as unchanged. Other
    columns are ignored. Leaves are ordered by doc_id in each source, equal ids by digest, and
    null comes first, also among sources. proof_sha256 is the digest of all nodes beside the
    way from the leaf to the root. folded_root is the root that the received form gives, and
    verified tells whether it is that of the tree. An empty table gives no rows. One task
    holds ``levels`` levels of the tree at a time, so up to 16 ** levels leaves.
    """
    rows = rows.select("doc_id", "source", "leaf", F.coalesce("received", "leaf").alias("received"))
    order = ["source", "doc_id", "leaf", "received"]
    rows = cut(rows)  # before the sort, as dividing rows into ranges reads them twice
    leaves = dense_ids(cut(rows.repartitionByRange(*order).sortWithinPartitions(*order)), "place", 0)
    sources = leaves.groupBy("source").agg(F.min("place").alias("first"), F.count("*").alias("nodes"))
    sources = cut(dense_ids(cut(sources.repartitionByRange("first").sortWithinPartitions("first")), "tree", 0).withColumnRenamed("source", "name"))
    count, most = sources.agg(F.count("*"), F.max("nodes")).first()
    placed = leaves.join(checked(sources), F.col("source").eqNullSafe(F.col("name"))).select(
        "tree", (F.col("place") - F.col("first")).alias("pos"), "nodes", F.col("leaf").alias("digest"), "received", "doc_id")
    own = _tiers(placed, most or 0, levels)
    shared = _tiers(own[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("pos"), F.lit(count).alias("nodes"), "digest"), count, levels)
    root = shared[-1].select("digest").first()
    nothing = F.array().cast("array<string>")
    ways = shared[-1].select("tree", "pos", "digest", F.lit("").alias("subroot"), nothing.alias("lefts"), nothing.alias("rights"))
    blocks = lambda table: table.withColumn("block", F.col("pos")).groupBy("tree", "block")
    for tier in reversed(shared[:-1]):
        ways = _by_block(tier, levels).cogroup(blocks(ways)).applyInArrow(lambda below, above: _ways(below, above, levels), _WAYS)
    ways = cut(ways.select(F.col("pos").alias("tree"), F.lit(0).cast("long").alias("pos"), "digest", F.col("digest").alias("subroot"), "lefts", "rights"))
    for tier in reversed(own[1:-1]):
        ways = _by_block(tier, levels).cogroup(blocks(ways)).applyInArrow(lambda below, above: _ways(below, above, levels), _WAYS)
    kind = placed.schema["doc_id"].dataType.simpleString()
    found = _by_block(placed, levels).cogroup(blocks(ways)).applyInArrow(
        lambda below, above: _audit(below, above, levels), f"doc_id {kind}, leaf string, subroot string, proof_sha256 string, folded_root string")
    root = F.lit(root and root[0])
    return found.select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))

"""Nearest neighbours, Merkle audits and importance samples against brute-force versions on made-up rows."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonedemand.llm import importance_sampling, merkle, neighbour_graph


def _nearest(vectors: dict, queries: list, count: int) -> dict:
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in vectors.items() if v and None not in v and np.isfinite(v).all() and any(v)}
    found = {}
    for q in queries:
        if q in unit:
            near = sorted((-float(unit[q] @ u), i) for i, u in unit.items() if i != q and len(u) == len(unit[q]))[:count]
            found[q] = [(k + 1, i, pytest.approx(-s)) for k, (s, i) in enumerate(near)]
    return found


def test_nearest_vectors_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "SHARD", 40)
    monkeypatch.setattr(neighbour_graph, "QUERIES", 10)
    pick = np.random.default_rng(7)
    vectors = dict(enumerate(pick.normal(size=(150, 6)).tolist()))
    vectors |= {k: vectors[3] for k in range(200, 230)}  # many copies of one vector
    vectors |= {300: None, 301: [], 302: [0.0] * 6, 303: [float("nan")] + [1.0] * 5, 304: [None] + [1.0] * 5, 305: [1e300] * 6, 306: [1.0, 2.0], 307: [2.0, 1.0], 308: [1.0]}
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in vectors.items()] + [(None, [1.0] * 6, "x", 1), (5, vectors[5], "x", 1)],
                                  "vec_id long, embedding array<double>, shard string, ids int")
    queries = [3, 5, 40, 210, *range(300, 309)]
    found = {}
    for r in neighbour_graph.nearest_vectors(table, table.where(F.col("vec_id").isin(queries)), 4).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    vectors[305] = [1.0] * 6  # of one direction, and squares of the original overflow
    assert found == {q: near for q, near in _nearest(vectors, queries, 4).items() if near}


def test_graph_finds_most_neighbours():
    pick = np.random.default_rng(2)
    # Hard cases: spread in all directions, and tight groups far from each other.
    groups = np.repeat(pick.normal(size=(300, 48)), 10, axis=0) + pick.normal(size=(3_000, 48)) * 0.05
    for vectors in (pick.normal(size=(3_000, 48)), groups[pick.permutation(3_000)]):
        vectors = neighbour_graph._unit(vectors).astype(np.float32)
        layers = neighbour_graph.build_graph(vectors)
        assert [len(x) for x in layers] == [3_000, 188, 12]
        queries = vectors[::10]
        found = neighbour_graph.search_graph(vectors, layers, queries, 6)
        best = np.argsort(-(queries @ vectors.T), axis=1)[:, :6]
        assert np.mean([len(set(a) & set(b)) / 6 for a, b in zip(found.tolist(), best.tolist())]) >= 0.95


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash("".join(levels[-1][k:k + 16])) for k in range(0, len(levels[-1]), 16)])
    return levels


@pytest.mark.parametrize("levels", [1, 3])
def test_audit_equals_folding_each_leaf(spark, levels):
    sources = {None: 1, "": 17, "a": 300, "é": 16, "z": 2} | {f"s{k}": 1 for k in range(20)}
    rows, number = [], 0
    for source, count in sources.items():
        for _ in range(count):
            leaf = _hash(f"leaf {number}")
            rows.append((number, source, leaf, (None, leaf, _hash(f"changed {number}"))[number % 3], "x", 5))
            number += 1
    table = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "doc_id long, source string, leaf string, received string, tree string, pos int")
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: _levels([r[2] for r in rows if r[1] == s]) for s in order}
    top, want = _levels([own[s][-1][0] for s in order]), {}
    for doc_id, source, leaf, received, *_ in rows:
        digest, proof, at = received or leaf, "", own[source][0].index(leaf)
        for tree, k in ((own[source], at), (top, order.index(source))):
            for level in tree[:-1]:
                run, place = level[k // 16 * 16:k // 16 * 16 + 16], k % 16
                proof += "".join(run[:place] + run[place + 1:])
                digest, k = _hash("".join(run[:place] + [digest] + run[place + 1:])), k // 16
        want[doc_id] = (leaf, own[source][-1][0], top[-1][0], _hash(proof), digest, digest == top[-1][0])
    assert {r["doc_id"]: tuple(r)[1:] for r in merkle.audit(table, levels).collect()} == want


def test_versions_share_untouched_nodes():
    leaves = [merkle.Node(_hash(str(k))) for k in range(32)]
    tree = merkle.Node.over((merkle.Node.over(tuple(leaves[:16])), merkle.Node.over(tuple(leaves[16:]))))
    changed = tree.version([1, 3], _hash("new"))
    assert changed.below[0] is tree.below[0] and changed.below[1].below[4] is tree.below[1].below[4]
    assert changed.digest != tree.digest and changed.version([1, 3], leaves[19].digest).digest == tree.digest


def test_row_digest_tells_null_from_empty(spark):
    rows = spark.createDataFrame([(1, None, "é"), (None, "", "-")], "a long, b string, c string")
    found = [r[0] for r in rows.select(merkle.row_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert found == [_hash("1:1-2:é"), _hash("-0:1:-")]


def test_long_texts_are_counted_in_parts(monkeypatch):
    text = b"one two three, four -- five! six SEVEN" * 9
    ((words, whole),) = importance_sampling._buckets(text)
    for block in (1, 5, 40):
        monkeypatch.setattr(importance_sampling, "BLOCK", block)
        parts = list(importance_sampling._buckets(text))
        assert len(parts) > 5 and sum(n for n, _ in parts) == words
        assert Counter(b for _, buckets in parts for b in buckets) == Counter(whole)


def test_importance_equals_counting_every_run(spark):
    pick = random.Random(3)
    word = lambda: "".join(pick.choices("abÀxyz09", k=pick.randint(1, 3)))
    texts = [pick.choice((" ", "-", " \n")).join(word() for _ in range(pick.choice((1, 19, 20, 60)))) for _ in range(200)]
    texts = dict(enumerate(texts + [None, "", " .! ", texts[0].upper(), "A" * 500]))
    items = [texts[k] for k in range(0, 40, 2)] + [None, ""]
    clean = lambda text: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = lambda text: [zlib.crc32(" ".join(w[k:k + n]).encode()) % 10_000 for w in [clean(text)] for n in (1, 2, 3) for k in range(len(w) - n + 1)]
    corpus, target = (Counter(b for text in x for b in runs(text)) for x in (texts.values(), items))
    s, t = corpus.total() + 10_000, target.total() + 10_000
    want = {}
    for i, text in texts.items():
        uniform = (int(_hash(f"42:{i}")[:8], 16) + 0.5) / 2 ** 32
        weight = sum(math.floor(1000 * math.log((target[b] + 1) * s / ((corpus[b] + 1) * t))) for b in runs(text))
        want[i] = [len(runs(text)), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))), None]
    fit = sorted((i for i in texts if len(clean(texts[i])) >= 20), key=lambda i: (-want[i][2], i))
    for k, i in enumerate(fit[:len(fit) * 30 // 100]):
        want[i][3] = k + 1
    documents = spark.createDataFrame([(i, x, 1, "y") for i, x in texts.items()] + [(None, "no id " * 30, 1, "y")], "doc_id long, text string, score int, rank string")
    benchmark = spark.createDataFrame([(x,) for x in items], "text string")
    found = {r[0]: list(r)[1:] for r in importance_sampling.ranked_documents(documents.where("doc_id is not null"), benchmark, 30).collect()}
    assert found == want
    drawn = importance_sampling.resampled(documents.where("doc_id is not null"), benchmark, 30)
    assert drawn.columns == documents.columns and {r["doc_id"] for r in drawn.collect()} == {i for i in want if want[i][3]}
    unnamed = importance_sampling.ranked_documents(documents, benchmark, 100).where("doc_id is null").collect()
    assert [(r["score"], r["rank"]) for r in unnamed] == [(None, None)]


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, source string, text string, leaf string, received string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert importance_sampling.ranked_documents(documents, documents).count() == 0
    assert merkle.audit(documents).count() == 0
    assert neighbour_graph.nearest_vectors(vectors, vectors).count() == 0

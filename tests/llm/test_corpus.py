"""Corpus operations against brute-force versions on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from zonedemand.llm import (components, decontamination, embedding_dedup, language_id, line_dedup, mixing, ngram_join,
                            repeated_bytes, repeated_passages, secret_scan, sharding)

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, key string, size int, shard string, score int"


def _rows() -> list[tuple]:
    """Invented texts: near and exact copies, shared passages, repetition, nulls, empty and short texts."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdeü", k=pick.randint(1, 6)))
    shared = [word() for _ in range(45)]
    base = [[word() for _ in range(pick.choice((3, 30, 90, 200)))] for _ in range(25)]
    texts = [" ".join(x) for x in base] + [" ".join(base[3])] * 4 + [" ".join(x[:40] + shared + x[40:]) for x in base[5:12]]
    for k in range(12):
        near = list(base[k])
        near[pick.randrange(len(near))] = word()
        texts.append(("\n" if k % 2 else "  ").join(near).upper() if k % 3 else " ".join(near))
    texts += [None, None, "", " \n\t ", "a", "A", "x " * 300, "x " * 300, "é" * 250, "12 34 !"]
    return [(i, t, ("en", "de", None)[i % 3], ("s1", "s2", None)[i % 3], 1, "k", 2, "x", 3) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def _words(text, fold=False):
    text = text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text) if fold else text)


def _components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def _similar_groups(texts: dict) -> dict:
    """Set size and component of each document by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        w = _words(text, fold=True)
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    linked = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), c) for i, c in _components(sets, linked).items()}


def test_similar_documents_equal_all_pairs(documents, rows):
    want = _similar_groups({i: text for i, text, *_ in rows})
    assert {r[0]: (r[1], r[2]) for r in ngram_join.similar_documents(documents).collect()} == want


def test_similar_documents_in_a_crowd_of_changed_copies(spark):
    """Copies of one invented text, most too changed to link with it, and copies of those."""
    pick = random.Random(11)

    def changed(words: list, edits: int) -> list:
        words = list(words)
        for _ in range(edits):
            at = pick.randrange(len(words))
            words[at:at + pick.choice((0, 1, 1, 1, 2))] = [f"new{pick.randrange(10**6)}"]
        return words

    base = [f"w{k}" for k in range(150)]
    copies = [changed(base, pick.randrange(9)) for _ in range(260)]
    copies += [changed(pick.choice(copies[:30]), pick.randrange(5)) for _ in range(90)]
    texts = {i: " ".join(x) for i, x in enumerate(pick.sample(copies, len(copies)))}
    found = ngram_join.similar_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    want = _similar_groups(texts)
    assert len({c for _, c in want.values()}) > 50
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == want


def test_components_of_a_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 95), (7, 7), (None, 3)], "a long, b long")
    want = {i: 0 for i in range(41)} | {90: 90, 95: 90}
    assert {r["node"]: r["component"] for r in components.connected_components(links).collect()} == want


def test_passages_that_occurred_earlier(documents, rows):
    seen, want = set(), {}
    for i, text, *_ in rows:
        w, gone = _words(text), set()
        for k in range(len(w) - 19):
            window = tuple(w[k:k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert {r[0]: tuple(r[1:]) for r in repeated_passages.remove_repeated_passages(documents).collect()} == want


def test_byte_strings_that_occur_elsewhere(documents, rows):
    data = {i: (text or "").encode() for i, text, *_ in rows}
    count = {}
    for d in data.values():
        for k in range(len(d) - 199):
            count[d[k:k + 200]] = count.get(d[k:k + 200], 0) + 1
    for r in repeated_bytes.remove_repeated_bytes(documents).collect():
        d = data[r["doc_id"]]
        gone = {x for k in range(len(d) - 199) if count[d[k:k + 200]] > 1 for x in range(k, k + 200)}
        spans = sum(k - 1 not in gone for k in gone)
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == (len(d), len(gone), spans, bytes(x for k, x in enumerate(d) if k not in gone))


def test_contained_items(spark, documents, rows):
    texts = {i: _words(t, fold=True) for i, t, *_ in rows}
    items = [(0, " ".join(texts[7][5:25])), (1, "no such words are in any text here"), (2, None), (3, "a b"), (4, " ".join(texts[8][50:80]) + " odd end")]
    sets = lambda w: {tuple(w[k:k + 5]) for k in range(len(w) - 4)}
    want = {(i, j) for i, w in texts.items() for j, t in items if (s := sets(_words(t, fold=True))) and 100 * len(s & sets(w)) >= 80 * len(s)}
    table = spark.createDataFrame(items, "item_id long, text string")
    assert want and {(r["doc_id"], r["item_id"]) for r in decontamination.contained_items(documents, table).collect()} == want
    left = {r["doc_id"] for r in decontamination.without_items(documents, table).collect()}
    assert left == set(texts) - {i for i, _ in want}


def test_shards_have_the_smallest_capacity(documents, rows):
    found = sharding.shard_list(documents, 6).collect()
    order = [r["t"] for r in documents.select(F.coalesce("text", F.lit("")).alias("t")).distinct().orderBy(sharding.text_key(F.col("t"))).collect()]
    total = {t: sum(len((x[1] or "").encode()) + 1 for x in rows if (x[1] or "") == t) for t in order}

    def fits(capacity):
        shards = at = 0
        for t in order:
            if total[t] > capacity:
                return False
            if not shards or at + total[t] > capacity:
                shards, at = shards + 1, 0
            at += total[t]
        return shards <= 6

    sizes, slots = {}, {}
    for r in found:
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert max(sizes.values()) == next(c for c in itertools.count(1) if fits(c))
    assert all(sorted(x) == list(range(len(x))) for x in slots.values()) and len(found) == len(rows)


def test_mix_reaches_targets(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 600), ("c", 300), (None, 90)], "source string, size long")
    # Shares 5, 2, 1, 5 of 1000: a stops at 30 and null at 270; the other 700 go 2 to 1.
    want = {"a": 30.0, "b": 1400 / 3, "c": 700 / 3, None: 270.0}
    assert {r["source"]: pytest.approx(r["target"]) for r in mixing.source_targets(sizes, (5, 2, 1)).collect()} == want


def test_mix_emits_copies(documents):
    plan = {r["doc_id"]: r["copies"] for r in mixing.with_copies(documents).collect()}
    mixed = mixing.mix(documents)
    assert mixed.columns == documents.columns and max(plan.values()) <= 3
    assert {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == {k: v for k, v in plan.items() if v}


@pytest.mark.parametrize("block", [40, embedding_dedup.BLOCK])
def test_similar_vectors_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(12, 8))
    vectors = [(centres[k % 12] + pick.normal(size=8) * 0.15).tolist() for k in range(300)]
    vectors += [vectors[0], vectors[0], None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0], [2.0, 4.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    sound = {i: np.array(v) / np.linalg.norm(v) for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)}
    linked = [(a, b) for a, b in itertools.combinations(sound, 2) if len(sound[a]) == len(sound[b]) and sound[a] @ sound[b] >= 0.95]
    label = _components(range(len(vectors)), linked)
    want = {i: (sum(i in x for x in linked), label[i], label[i] == i) for i in label}
    assert {r[0]: tuple(r[1:]) for r in embedding_dedup.similar_vectors(table).collect()} == want


def test_similar_vectors_of_many_lengths(spark):
    rows = spark.range(2_400).select(F.col("id").alias("vec_id"), F.expr("transform(sequence(0, id div 2), x -> if(x = 0, 1 + id % 2, 1D))").alias("embedding"))
    found = {r["vec_id"]: r["component_id"] for r in embedding_dedup.similar_vectors(rows).where("vec_id >= 40").collect()}
    assert found == {k: k - k % 2 for k in range(40, 2_400)}


def test_large_groups_of_similar_vectors_take_little_memory():
    pick = np.random.default_rng(5)
    vectors = pick.normal(size=16) + pick.normal(size=(3_000, 16)) * 0.01
    frame = pd.DataFrame({"vec_id": range(3_000), "n": 1, "embedding": list(vectors), "one": 0, "other": 0, "side": 0})
    tracemalloc.start()
    found = embedding_dedup._compare(frame, 0.95)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 3_000 and (found["links"] == 2_999).all() and (found["least"] == 0).all()
    assert peak < 60e6  # eight bytes for each pair would be 72e6


def test_secrets_equal_single_expressions(spark):
    # Credentials made up for this test.
    parts = ["password: secret: abcdefgh", "API_KEY='Zm9vYmFy+/12='", "token=x", "AKIA" + "Q7" * 9, "AKIAX", "é" * 5, "0123456789abcdef" * 3, "plain words", "\n", "ghp_" + "a1" * 20]
    pick = random.Random(1)
    texts = [" ".join(pick.choices(parts, k=n)) for n in (1, 3, 8, 400)] + [None, "", "f" * 9000]
    found = {r["doc_id"]: [tuple(x) for x in r["secrets"]] for r in secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        want = [(m.start(), n, rule.kind, m.end()) for n, rule in enumerate(secret_scan.RULES)
                for m in re.finditer(rule.expression.decode(), text or "", re.A) if len(m[rule.group]) >= rule.least]
        assert found[i] == [(kind, a, b) for a, _, kind, b in sorted(want)]


def test_languages_and_their_shares(spark):
    pick = random.Random(2)
    syllables = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["sch", "ung", "ein", "ber"]}
    text = lambda lang, n: " ".join("".join(pick.choices(syllables[lang], k=3)) for _ in range(n))
    rows = [(i, text("ab"[i % 2] * 2, 60), "ab"[i % 2] * 2) for i in range(60)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(0, text("aa", 90)), (1, text("bb", 60) + " " + text("aa", 180)), (2, None), (3, "12 !"), (4, "")]
    found = {r["doc_id"]: r for r in language_id.identify(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert [found[i]["lang_pred"] for i in range(5)] == ["aa", "aa", "und", "und", "und"]
    assert found[0]["score"] == 1 and found[1]["score"] == pytest.approx(0.75, abs=0.1)


def test_language_filter_keeps_columns_of_any_name(spark):
    pick = random.Random(3)
    text = lambda: " ".join("".join(pick.choices(["ka", "lo", "mi"], k=3)) for _ in range(40))
    rows = [(k, text() if k % 5 else None, "aa", k, "x") for k in range(40)]
    documents = spark.createDataFrame(rows, ["doc_id", "text", "lang", "my col-1", "score"])
    kept = language_id.in_known_language(documents)
    assert kept.columns == documents.columns and {r["my col-1"] for r in kept.collect()} == {k for k in range(40) if k % 5}


def test_similar_lines_keep_one(spark):
    line = "the quick brown fox jumps over the lazy dog while it rains on the old stone bridge"
    texts = [line + "\nother words here", line.replace("lazy", "hazy"), "\n\n" + line, None, "short\nshort"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {(r["doc_id"], r["line_no"]) for r in line_dedup.similar_lines(table).where("kept").collect()}
    assert kept == {(0, 0), (0, 1), (2, 0), (2, 1), (4, 0)}


def _line_components(spark, lines: list[str]) -> list[int]:
    """For each line, the number of the first line in its component."""
    found = line_dedup.similar_lines(spark.createDataFrame([(0, "\n".join(lines))], "doc_id long, text string")).orderBy("line_no").collect()
    first = {}
    return [first.setdefault(r["component_id"], r["line_no"]) for r in found]


def test_similar_lines_without_spaces(spark):
    pick = random.Random(4)
    han = "".join(chr(pick.randrange(0x4E00, 0x9FA5)) for _ in range(100))
    row = "\t".join(str(pick.randrange(10**6)) for _ in range(20))
    lines = ["甲" + han, "乙" + han, "2024-01-05\t" + row, "2024-01-06\t" + row, "abcdefghijklmno", "abcdefghijklmnX", "stuvwxyz", "stuvwxyz!"]
    assert _line_components(spark, lines) == [0, 0, 2, 2, 4, 4, 6, 6]


def test_similar_lines_of_different_lengths(spark):
    assert _line_components(spark, ["-" * 40, "-" * 80, "=-" * 9, "-" * 6, "=-" * 70, "-" * 12]) == [0, 0, 2, 0, 2, 0]


@pytest.mark.parametrize("crowd", [4, line_dedup.CROWD])
def test_similar_lines_equal_all_pairs_among_unrelated_ones(spark, monkeypatch, crowd):
    monkeypatch.setattr(line_dedup, "CROWD", crowd)
    pick = random.Random(6)
    word = lambda: "".join(pick.choices("abcdefghijklmnop", k=pick.randint(2, 8)))
    # Phrases that many unrelated lines share, so that most bands of near copies hold others too.
    phrases = [" ".join(word() for _ in range(5)) for _ in range(12)]
    lines = [" ".join(pick.choice(phrases) if pick.random() < 0.8 else word() for _ in range(6)) for _ in range(250)]
    for line in lines[:60]:
        at = pick.randrange(len(line))
        lines.append(line[:at] + "#" + line[at + 1:])
    sets = [{x[k:k + 5] for k in range(len(x) - 4)} for x in lines]
    linked = [(a, b) for a, b in itertools.combinations(range(len(lines)), 2) if len(sets[a] & sets[b]) * 5 >= 4 * len(sets[a] | sets[b])]
    label = _components(range(len(lines)), linked)
    assert _line_components(spark, lines) == [label[k] for k in range(len(lines))]


def test_lines_with_a_common_phrase_need_no_table_of_shingles(spark, monkeypatch):
    pick = random.Random(7)
    text = lambda n: "".join(pick.choices("abcdefgh ", k=n))
    phrase = "Mumm" * 3 + text(30)
    lines = [phrase + text(60) for _ in range(80)]
    lines += [x[:-1] + "#" for x in lines[:5]]
    stored, write = {}, line_dedup.written

    def counted(table, name):
        out = write(table, name)
        stored[name] = out.count()
        return out

    monkeypatch.setattr(line_dedup, "written", counted)
    assert _line_components(spark, lines) == [*range(80), *range(5)]
    assert stored["crowded-shingles"] == 0


def test_near_copies_are_paired_once(spark):
    pick = random.Random(10)
    line = "".join(pick.choices("abcdefgh ", k=200))
    table = spark.createDataFrame([(k, line[:40 * k] + "#" + line[40 * k + 1:]) for k in range(4)], "line_key long, line string")
    sketches = line_dedup._sketches(table, 5)
    members = sketches.selectExpr("explode(sequence(line_key, 9)) as band", "line_key", "size", "line_key as component")
    paired = line_dedup._paired(members, sketches, 80).select("line_key", "other_line_key").collect()
    assert sorted(map(tuple, paired)) == list(itertools.combinations(range(4), 2))


def test_lines_that_share_one_phrase_are_not_compared(spark, monkeypatch):
    pick = random.Random(11)
    text = lambda: "".join(pick.choices("abcdefgh ", k=60))
    # The phrase holds a single shingle of the kind that signatures take first.
    lines = [text() + "Mabcdefghhgfedcb" + text() for _ in range(40)]
    lines += [x[:-1] + "#" for x in lines[:5]]
    sizes, sketches = [], line_dedup._sketches

    def counted(needed, shingle):
        sizes.append(needed.count())
        return sketches(needed, shingle)

    monkeypatch.setattr(line_dedup, "_sketches", counted)
    assert _line_components(spark, lines) == [*range(40), *range(5)]
    assert sizes == [10]


def test_parities_rule_out_unlike_lines_only(spark):
    pick = random.Random(8)
    lines = ["".join(pick.choices("abcdefgh ", k=300)) for _ in range(40)]
    lines += [x[:150] + "#" + x[151:] for x in lines]
    table = spark.createDataFrame(list(enumerate(lines)), "line_key long, line string")
    pairs = spark.createDataFrame(list(itertools.combinations(range(80), 2)), "a long, b long")
    left = line_dedup._plausible(pairs, line_dedup._sketches(table, 5), 80)
    assert sorted(map(tuple, left.collect())) == [(k, k + 40) for k in range(40)]


def test_similar_lines_that_mix_scripts(spark):
    pick = random.Random(9)
    han = "".join(chr(pick.randrange(0x4E00, 0x9FA5)) for _ in range(60))
    latin = "".join(pick.choices("abcdfghijklnop ", k=120))
    # Few characters here begin a shingle of a signature, or all of them stand in one half.
    lines = [latin + han, latin[:60] + "!" + latin[61:] + han, latin * 2, latin * 2 + "!", latin[::-1] + han[::-1]]
    assert _line_components(spark, lines) == [0, 0, 2, 2, 4]


def test_empty_tables(spark, empty):
    items = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for found in (ngram_join.similar_documents(empty), repeated_passages.remove_repeated_passages(empty), repeated_bytes.remove_repeated_bytes(empty),
                  decontamination.contained_items(empty, items), sharding.shard_documents(empty), mixing.mix(empty), secret_scan.secret_digest(empty),
                  language_id.predicted_languages(empty), line_dedup.similar_lines(empty), embedding_dedup.similar_vectors(vectors)):
        assert found.count() == 0

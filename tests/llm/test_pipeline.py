"""The stages of the corpus pipeline, one by one and together, on made-up documents with odd rows and columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", "my col-1", "shard", "score"]
STAGES = dict(corpus_pipeline.STAGES)


def _prose(pick: random.Random, words: int) -> str:
    return " ".join("".join(pick.choices(["ka", "lo", "mi", "ta", "ru", "ne"], k=pick.randint(2, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    pick = random.Random(9)
    texts = [_prose(pick, 60) for _ in range(60)]
    item = _prose(pick, 25)
    near = texts[4].rsplit(" ", 1)[0] + " changed"
    texts += [texts[3], texts[3], near, f"{texts[5]} {item} {texts[6]}", None, "", "12 34 !?", texts[7].upper()]
    rows = [(k, t, "xx", (None, "a", "b")[k % 3], len(t or ""), k, "old", 0.5) for k, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, `my col-1` long, shard string, score double")
    folder = str(tmp_path_factory.mktemp("tables"))
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None), (None, "no such words are in any of these texts")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return documents, folder


@pytest.mark.parametrize("name, gone", [
    ("language ID", {64, 65, 66}),  # null, empty, and without letters
    ("n-gram Jaccard join", {60, 61, 62, 67}),  # exact copies, a near one, and one in capitals
    ("benchmark decontamination", {63}),
])
def test_filters_drop_what_they_should_and_keep_the_rest(spark, corpus, name, gone):
    documents, folder = corpus
    kept = STAGES[name](spark, documents, folder)
    assert kept.columns == COLUMNS
    assert {r["doc_id"] for r in kept.collect()} == set(range(68)) - gone


def test_mix_repeats_whole_rows(spark, corpus):
    documents, folder = corpus
    mixed = STAGES["mixing sources to target weights"](spark, documents, folder)
    assert mixed.columns == COLUMNS and 0 < mixed.count() <= 3 * 68
    assert mixed.exceptAll(mixed.intersectAll(documents.unionAll(documents).unionAll(documents))).count() == 0


def test_pipeline_shards_what_the_stages_keep(spark, corpus):
    documents, folder = corpus
    found = corpus_pipeline.run(spark, folder).collect()
    assert not {r["doc_id"] for r in found} & {60, 61, 62, 63, 64, 65, 66, 67} and len(found) > 20
    slots = {}
    for r in found:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert set(slots) <= set(range(16)) and all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_stages_take_empty_tables(spark, corpus):
    documents, folder = corpus
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.limit(0), folder).count() == 0

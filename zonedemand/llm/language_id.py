"""Languages of a text and their shares, from a mixture of n-gram models.

Every language has a model of byte trigrams, learned from labelled documents. A text is a
mixture: each run of a few words is written in one language, and expectation-maximisation
finds the shares of the languages that make the text most likely. Starting with all
languages, the weakest is dropped as long as that costs less likelihood than the penalty
for keeping it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from zonedemand.llm.text import chunks

BUCKETS = 1 << 16
RUN_WORDS = 8
UNDETERMINED = "und"

#: Letters in lower case and bytes of other characters stay; the rest is a space.
_PLAIN = np.full(256, 32, dtype=np.uint8)
_PLAIN[128:] = np.arange(128, 256)
for _first in (65, 97):
    _PLAIN[_first:_first + 26] = np.arange(97, 123)


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Plain bytes with a space after each text, trigram buckets around each byte, and text offsets."""
    plain = _PLAIN[data]
    if len(data) > 1:  # capital letters with accents, two bytes each, in lower case
        capital = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
        plain[1:][capital] += 0x20
    plain = np.insert(plain, offsets[1:], 32)
    wide = plain.astype(np.uint32)
    code = np.zeros(len(plain), dtype=np.uint32)
    code[1:] = wide[:-1] << np.uint32(16)
    code[:1] = 32 << 16
    code |= wide << np.uint32(8)
    code[:-1] |= wide[1:]
    code[-1:] |= np.uint32(32)
    return plain, (code * np.uint32(0x9E3779B1)) >> np.uint32(16), offsets + np.arange(len(offsets))


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood of each trigram bucket (columns) in each language (rows)."""

    languages: tuple[str, ...]
    scores: np.ndarray


def train(documents: DataFrame) -> LanguageModel:
    """A model from all documents (text, lang) with a text and a language.

    Only counts reach Spark's driver, at most 65,536 for each language.
    """
    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = batch.column("lang")
            for start, stop, data, offsets in chunks(batch.column("text")):
                plain, buckets, ends = _trigrams(data, offsets)
                names, own = np.unique(languages.slice(start, stop - start).to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
                owner = np.repeat(own, np.diff(ends))[plain != 32]
                found = np.bincount(owner * BUCKETS + buckets[plain != 32], minlength=len(names) * BUCKETS).reshape(-1, BUCKETS)
                for name, row in zip(names.tolist(), found):
                    totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            used = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(row[used])], names=["lang", "bucket", "n"])

    labelled = documents.select("text", "lang").where("text is not null and lang is not null")
    counts = labelled.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), BUCKETS), 0.1)
    table[[languages.index(x) for x in counts["lang"]], counts["bucket"].to_numpy(dtype=int)] += counts["n"]
    return LanguageModel(tuple(languages), np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def _fit(likelihood: np.ndarray, starts: np.ndarray, owner: np.ndarray, shares: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares after some rounds of expectation-maximisation, and each text's log-likelihood."""
    sizes = np.diff(np.append(starts, len(owner)))[:, None]
    for _ in range(rounds):
        joint = likelihood * shares[owner]
        shares = np.add.reduceat(joint / joint.sum(axis=1, keepdims=True), starts) / sizes
    return shares, np.add.reduceat(np.log((likelihood * shares[owner]).sum(axis=1)), starts)


def _shares(scores: np.ndarray, starts: np.ndarray, penalty: float) -> np.ndarray:
    """Language shares of each text from the scores of its runs (rows) in each language."""
    likelihood = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -60))
    sizes = np.diff(np.append(starts, len(scores)))
    owner = np.repeat(np.arange(len(starts)), sizes)
    shares, fit = _fit(likelihood, starts, owner, np.full((len(starts), scores.shape[1]), 1 / scores.shape[1]), 10)
    cost = penalty * np.log1p(sizes)
    for _ in range(scores.shape[1] - 1):
        weakest = np.where(shares > 0, shares, 2).argmin(axis=1)
        fewer = shares.copy()
        fewer[np.arange(len(fewer)), weakest] = 0
        total = fewer.sum(axis=1, keepdims=True)
        able = total[:, 0] > 0
        fewer = np.where(able[:, None], fewer / np.where(total > 0, total, 1), shares)
        fewer, less = _fit(likelihood, starts, owner, fewer, 4)
        better = able & (fit - less <= cost)
        if not better.any():
            break
        shares, fit = np.where(better[:, None], fewer, shares), np.where(better, less, fit)
    return shares


def identify(documents: DataFrame, model: LanguageModel, penalty: float = 3.0) -> DataFrame:
    """documents with lang_pred, score and languages.

    documents has text. languages lists the languages of the text with their shares, the
    largest first; lang_pred is the first and score its share. A text that is null or has
    no letter is undetermined (``und``, score 0, no languages), as is every text if the
    model knows no language. Columns with the added names are replaced.
    """
    documents = documents.drop("lang_pred", "score", "languages")
    shared = documents.sparkSession.sparkContext.broadcast(model)  # 256 KB for each language

    def run(batches):
        names, table = np.array(shared.value.languages, dtype=object), shared.value.scores
        for batch in batches:
            found = [[] for _ in range(batch.num_rows)]
            for start, stop, data, offsets in chunks(batch.column("text")) if len(names) else ():
                plain, buckets, ends = _trigrams(data, offsets)
                first = np.flatnonzero((plain != 32) & (np.append(32, plain[:-1]) == 32))
                text = np.searchsorted(ends, first, side="right") - 1
                begins = np.searchsorted(text, np.arange(stop - start))
                runs = first[(np.arange(len(first)) - begins[text]) % RUN_WORDS == 0]
                text = np.searchsorted(ends, runs, side="right") - 1
                keep = _lettered(data, offsets)[text]
                if not keep.any():
                    continue
                scores = np.column_stack([np.add.reduceat(row[buckets], runs) for row in table])[keep]
                text = text[keep]
                starts = np.flatnonzero(np.diff(text, prepend=-1))
                for k, row in zip(text[starts].tolist(), _shares(scores.astype(np.float64), starts, penalty)):
                    found[start + k] = [{"lang": names[n], "share": float(row[n])} for n in np.argsort(-row, kind="stable") if row[n] > 0]
            tops = [x[0] if x else {"lang": UNDETERMINED, "share": 0.0} for x in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x["lang"] for x in tops], pa.string()), pa.array([min(1.0, x["share"]) for x in tops], pa.float64()), pa.array(found, kind)],
                names=[*batch.schema.names, "lang_pred", "score", "languages"])

    kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
    share = StructType().add("lang", "string").add("share", "double")
    schema = StructType([*documents.schema, *StructType().add("lang_pred", "string").add("score", "double").add("languages", ArrayType(share))])
    return documents.mapInArrow(run, schema)


def _lettered(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text has a letter of any script."""
    latin = np.append(0, np.cumsum(_PLAIN[data] - 97 < 26))
    found = np.diff(latin[offsets]) > 0
    for k in np.flatnonzero(~found & (np.diff(offsets) > 0)).tolist():
        found[k] = any(map(str.isalpha, data[offsets[k]:offsets[k + 1]].tobytes().decode()))
    return found


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predicted_languages(documents: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score, languages), with a model from the documents not held out."""
    out = held_out(F.col("doc_id"))
    model = train(documents.where(~out).select("text", "lang"))
    return identify(documents.select("doc_id", out.alias("held_out"), "text"), model).drop("text")


def in_known_language(documents: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents in which one language has a share of at least ``least``."""
    model = train(documents.where(~held_out(F.col("doc_id"))).select("text", "lang"))
    rows = identify(documents.select(F.struct("*").alias("row"), "text"), model)
    return rows.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least)).select("row.*")

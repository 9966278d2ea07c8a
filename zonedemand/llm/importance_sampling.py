"""Draw documents whose word n-grams resemble those of a target corpus.

Runs of one to three words are counted in hash buckets, over all documents and over the
target. A bucket's gain is the logarithm of how much more frequent it is in the target, and
a document's weight is the sum of its gains. Gumbel noise on the weights turns the highest
scores into a weighted sample without replacement.

Words come from the UTF-8 bytes: one translation table lower-cases A-Z and blanks what
separates words, and a split gives the words. The checksum of a run seeds that of the next
longer one, so each word costs one short checksum for each length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonedemand.llm.components import cut
from zonedemand.operators.messages import dense_ids

#: Hash buckets, and words of the longest run.
BUCKETS, LONGEST = 10_000, 3
#: Bytes of a text that are split into words at once.
BLOCK = 1 << 20

#: A-Z become a-z, other ASCII characters than letters and digits become spaces.
_WORD_BYTES = bytes(k + 32 if 65 <= k <= 90 else k if 48 <= k <= 57 or 97 <= k <= 122 or k >= 128 else 32 for k in range(256))


def _buckets(text: bytes) -> Iterator[tuple[int, list[int]]]:
    """The number of words and the buckets of all runs, for one part of the text after the other."""
    text, at, before = text.translate(_WORD_BYTES), 0, []
    while at < len(text):
        end = text.find(b" ", at + BLOCK)
        end = len(text) if end < 0 else end
        words = before + text[at:end].split()
        spaced = [b" " + w for w in words]
        hashes, found = list(map(crc32, words)), []
        for size in range(1, LONGEST + 1):
            if size > 1:
                hashes = list(map(crc32, spaced[size - 1:], hashes))
            # The part before counted the runs that end in its words.
            found += [h % BUCKETS for h in hashes[max(0, len(before) - size + 1):]]
        yield len(words) - len(before), found
        at, before = end, words[1 - LONGEST:]


def _texts(column: pa.Array) -> Iterator[bytes]:
    wide = pa.types.is_large_string(column.type)
    return (x.as_py() or b"" for x in column.cast(pa.large_binary() if wide else pa.binary()))


def bucket_counts(texts: DataFrame) -> list[int]:
    """How many runs of each bucket all texts hold. The driver gets one number for each bucket."""
    def run(batches):
        counts = Counter()
        for batch in batches:
            for text in _texts(batch.column(0)):
                for _, buckets in _buckets(text):
                    counts.update(buckets)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(counts.keys(), pa.int32()), "n": pa.array(counts.values(), pa.int64())})

    counts = texts.select("text").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect()
    found = dict(map(tuple, counts))
    return [found.get(k, 0) for k in range(BUCKETS)]


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """1000 times the logarithm of how much more frequent each bucket is in the target, with one run added to each."""
    s, t = float(sum(corpus) + BUCKETS), float(sum(target) + BUCKETS)
    return [math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(corpus, target)]


def _weights(documents: DataFrame, gains: list[int]) -> DataFrame:
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long"

    def run(batches):
        for batch in batches:
            rows = []
            for text in _texts(batch.column(1)):
                words = features = weight = 0
                for n, buckets in _buckets(text):
                    words, features, weight = words + n, features + len(buckets), weight + sum(map(gains.__getitem__, buckets))
                rows.append((words, features, weight))
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def gumbel_noise(doc_id: Column, seed: int = 42) -> Column:
    """1000 times a Gumbel variate, rounded down, which depends on the seed and the id alone."""
    text = F.concat(F.lit(f"{seed}:"), doc_id.cast("string"))
    uniform = (F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def ranked_documents(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """(doc_id, n_features, weight, score, rank): how much each document resembles the target, and which are drawn.

    documents has doc_id and text, target has text; other columns are ignored. Of the
    documents with at least ``least_words`` words, ``percent`` in a hundred (rounded down)
    are drawn, by highest score, then smallest doc_id; rank counts them from 1 and is null
    for the others. A null or empty text has no words and weighs 0. A row without doc_id has
    no score and is never drawn. Rows that repeat a doc_id are ranked on their own. An empty
    target favours rare words; an empty table gives no rows.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    scored = _weights(documents, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    # Stored before it is sorted, as dividing rows into ranges reads them twice.
    scored = cut(scored.withColumn("fit", F.col("score").isNotNull() & (F.col("n_words") >= least_words)).drop("n_words"))
    order = [F.col("fit").desc(), F.col("score").desc(), F.col("doc_id"), F.col("n_features"), F.col("weight")]
    scored = cut(scored.repartitionByRange(*order).sortWithinPartitions(*order))
    most = percent * scored.where("fit").count() // 100
    rank = F.when(F.col("position") <= most, F.col("position"))
    return dense_ids(scored, "position").select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def resampled(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """The documents that :func:`ranked_documents` draws, with all their columns. Rows that repeat a drawn doc_id all stay."""
    drawn = ranked_documents(documents, target, percent, least_words, seed).where("rank is not null").select(F.col("doc_id").alias("_drawn"))
    return documents.join(drawn, documents["doc_id"] == drawn["_drawn"], "left_semi")

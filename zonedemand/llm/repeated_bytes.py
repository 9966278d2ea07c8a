"""Remove byte strings that occur more than once in a corpus.

This follows suffix sorting by bucket-pointer refinement, without a suffix array of the
whole corpus, and with a single refinement. Every suffix gets a bucket by a hash of its
first ``length / 2`` bytes. It is refined once, by the bucket of the suffix that begins
that many bytes later, which tells strings of ``length`` bytes apart. Identifiers are
hashes of content, so tasks agree on them without numbering. Three things keep the number
of shuffled suffixes small:

* A string is represented by the smallest bucket inside it; equal strings have equal ones.
* Suffixes whose bucket has no other member are not refined.
* Neighbouring suffixes with one representative are first compared as one long string.
  They are compared one by one only where such strings differ, at the ends of repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonedemand.llm.recurrence import recurring, window_minima
from zonedemand.llm.text import ByteHashes, chunks, mix

#: Bits of a place that hold how many neighbouring strings it stands for.
RUN_BITS = 12
_REFINE = np.uint64(0xD1342543DE82EF95)


def refined(buckets: np.ndarray, step: int) -> np.ndarray:
    """Buckets of strings twice as long, from each bucket and the one ``step`` bytes later."""
    return mix(buckets[:-step] * _REFINE + buckets[step:]) if len(buckets) > step else buckets[:0]


def _chunks(batches, length: int, size: int):
    """(batch part, offsets, byte hashes, buckets of ``size`` bytes, which strings lie in one text)."""
    for batch in batches:
        for start, stop, data, offsets in chunks(batch.column("text")):
            inside = np.zeros(max(0, len(data) - length + 1), dtype=bool)
            for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                inside[begin:max(begin, end - length + 1)] = True
            hashes = ByteHashes(data)
            yield batch.slice(start, stop - start), offsets, hashes, hashes.every(size), inside


def _owners(offsets: np.ndarray, places: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, places, side="right") - 1


def _runs(part: pa.RecordBatch, offsets: np.ndarray, least: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First string and number of strings of each run with one recurring representative."""
    alive = np.zeros(len(inside), dtype=bool)
    lists = part.column("keys")
    for k, (begin, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        alive[begin:end] = np.isin(least[begin:end], np.asarray(lists[k].values).view(np.uint64))
    alive &= inside
    fresh = alive.copy()
    fresh[1:] &= ~alive[:-1] | (least[1:len(alive)] != least[:len(alive) - 1])
    starts = np.flatnonzero(fresh)
    ends = np.flatnonzero(alive & np.append(fresh[1:] | ~alive[1:], True)) + 1 if len(alive) else starts
    counts = ends - starts
    pieces = -(-counts // ((1 << RUN_BITS) - 1))
    if (pieces > 1).any():
        of = np.repeat(np.arange(len(starts)), pieces)
        shift = (np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * ((1 << RUN_BITS) - 1)
        starts, counts = starts[of] + shift, np.minimum(counts[of] - shift, (1 << RUN_BITS) - 1)
    return starts, counts


def _places(offsets: np.ndarray, starts: np.ndarray, counts: np.ndarray):
    owners = _owners(offsets, starts)
    return owners, (starts - offsets[owners] << RUN_BITS) | counts


def repeats(documents: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Two tables (doc_id, places) of strings that occur elsewhere: runs of them, and single ones."""
    size = length // 2

    def first(batches):
        for part, offsets, _, buckets, inside in _chunks(batches, length, size):
            _, places = window_minima(buckets, length - size + 1, inside)
            yield part.column("doc_id"), _owners(offsets, places), places * 0, buckets[places], None

    def runs(batches):
        for part, offsets, hashes, buckets, inside in _chunks(batches, length, size):
            least = window_minima(buckets, length - size + 1, inside)[0]
            starts, counts = _runs(part, offsets, least, inside)
            yield part.column("doc_id"), *_places(offsets, starts, counts), least[starts], hashes.strings(starts, starts + counts - 1 + length)

    def singles(batches):
        for part, offsets, _, buckets, inside in _chunks(batches, length, size):
            starts, counts = _runs(part, offsets, window_minima(buckets, length - size + 1, inside)[0], inside)
            owners, places = _places(offsets, starts, counts)
            silent = part.column("silent")
            new = np.ones(len(starts), dtype=bool)
            for k in np.unique(owners).tolist():
                if silent[k].is_valid:
                    own = slice(*np.searchsorted(owners, [k, k + 1]))
                    new[own] = ~np.isin(places[own], np.asarray(silent[k].values))
            starts, counts = starts[new], counts[new]
            each = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            yield part.column("doc_id"), *_places(offsets, each, np.ones_like(each)), refined(buckets, size)[each], None

    keys = recurring(documents, first).groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    alive = documents.join(keys, "doc_id")
    # Of equal runs, one has to speak for all where others with the same representative differ.
    long = recurring(alive, runs).groupBy("doc_id").agg(
        F.collect_list("place").alias("runs"), F.collect_list(F.when(~F.col("speaks"), F.col("place"))).alias("silent"))
    short = recurring(alive.join(long, "doc_id", "left"), singles).groupBy("doc_id").agg(F.collect_list("place").alias("singles"))
    return long, short


def remove_repeated_bytes(documents: DataFrame, length: int = 200) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): each text without strings that occur elsewhere.

    documents has doc_id and text; other columns are ignored. A byte of the UTF-8 text
    goes if a string of ``length`` (an even number) bytes around it also begins anywhere
    else, in the same text or another, even if the two overlap. Strings are judged on the
    input and do not cross texts. kept is binary, as a cut can fall inside a character;
    n_spans counts the removed runs. A null text is empty. A row without doc_id stays
    whole and is compared with nothing. Rows that share a doc_id are not told apart; give
    each row its own.
    """
    documents = documents.select("doc_id", "text")
    named = documents.where("doc_id is not null")
    long, short = repeats(named, length)

    def run(batches):
        for batch in batches:
            counts, kept = [], []
            for text, *places in zip(*(batch.column(n) for n in ("text", "runs", "singles"))):
                data = np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8)
                edge = np.zeros(len(data) + 1, dtype=np.int64)
                for x in places:
                    if x.is_valid:
                        at = np.asarray(x.values)
                        np.add.at(edge, at >> RUN_BITS, 1)
                        np.add.at(edge, (at >> RUN_BITS) + (at & (1 << RUN_BITS) - 1) - 1 + length, -1)
                gone = np.cumsum(edge[:-1]) > 0
                counts.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())))
                kept.append(data[~gone].tobytes())
            numbers = [pa.array(x, pa.int64()) for x in (zip(*counts) if counts else [(), (), ()])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *numbers, pa.array(kept, pa.binary())],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    empty = F.lit(None).cast("array<long>")
    rows = (named.join(long, "doc_id", "left").join(short, "doc_id", "left")
            .unionByName(documents.where("doc_id is null").withColumns({"runs": empty, "silent": empty, "singles": empty})))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")

"""Remove word passages that occurred earlier in a corpus.

Windows of a fixed number of words are compared level by level. At the first level each
window is represented by the run of a quarter of its words that has the smallest hash;
equal windows have equal ones. Windows whose run occurs nowhere else are done with. The
others are compared by runs of twice that length, and so on, until whole windows are
compared. Only the survivors of one level are hashed and shuffled at the next.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonedemand.llm.recurrence import recurring, window_minima
from zonedemand.llm.text import chunks, window_hashes, word_hashes


def _windows(batches, window: int):
    """(ids, batch part, word hashes, word offsets, which windows lie in one text) for each chunk."""
    for batch in batches:
        for start, stop, data, offsets in chunks(batch.column("text")):
            words, ends = word_hashes(data, offsets, fold=False)
            last = np.repeat(ends[1:], np.diff(ends))
            inside = (np.arange(len(words)) + window <= last)[:max(0, len(words) - window + 1)]
            part = batch.slice(start, stop - start)
            yield part.column("doc_id"), part, words, ends, inside


def _alive(part: pa.RecordBatch, least: np.ndarray, ends: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """The windows whose smallest run is among those known to recur in their document."""
    alive = np.zeros(len(inside), dtype=bool)
    lists = part.column("keys")
    for k, (begin, end) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
        own = np.asarray(lists[k].values).view(np.uint64)
        alive[begin:end] = np.isin(least[begin:end], own)
    return alive & inside


def _candidates(documents: DataFrame, window: int, size: int, before: int | None) -> DataFrame:
    """(doc_id, keys): the recurring runs of ``size`` words; before: the last level's size."""
    def keyed(batches):
        for ids, part, words, ends, inside in _windows(batches, window):
            if before:
                inside = _alive(part, window_minima(window_hashes(words, before), window - before + 1, inside)[0], ends, inside)
            runs = window_hashes(words, size)
            _, places = window_minima(runs, window - size + 1, inside)
            yield ids, np.searchsorted(ends, places, side="right") - 1, places * 0, runs[places], None

    return recurring(documents, keyed).groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def _repeats(documents: DataFrame, window: int, before: int) -> DataFrame:
    """(doc_id, starts): windows, by first word, that occurred earlier."""
    def keyed(batches):
        for ids, part, words, ends, inside in _windows(batches, window):
            alive = _alive(part, window_minima(window_hashes(words, before), window - before + 1, inside)[0], ends, inside)
            starts = np.flatnonzero(alive)
            owners = np.searchsorted(ends, starts, side="right") - 1
            yield ids, owners, starts - ends[owners], window_hashes(words, window)[starts], None

    return recurring(documents, keyed, later=True).groupBy("doc_id").agg(F.collect_list("place").alias("starts"))


def covered(starts: np.ndarray, window: int, length: int) -> np.ndarray:
    """Which of ``length`` places are covered by windows that begin at ``starts``."""
    edge = np.zeros(length + 1, dtype=np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, np.minimum(starts + window, length), -1)
    return np.cumsum(edge[:-1]) > 0


def remove_repeated_passages(documents: DataFrame, window: int = 20) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): each text without the passages that occurred earlier.

    documents has doc_id and text; other columns are ignored. A word goes if some
    ``window`` (a multiple of four) consecutive words around it also begin earlier, in a
    document with a smaller doc_id or further ahead in its own. Windows are judged on the
    input. kept has the remaining words joined by single spaces. A null text has no
    words. A row without doc_id stays whole and is compared with nothing. Rows that share
    a doc_id are not told apart; give each row its own.
    """
    documents = documents.select("doc_id", "text")
    named = documents.where("doc_id is not null")
    size, found = window // 4, _candidates(named, window, window // 4, None)
    while size * 2 < window:
        found = _candidates(named.join(found, "doc_id"), window, size * 2, size)
        size *= 2
    repeats = _repeats(named.join(found, "doc_id"), window, size)

    def run(batches):
        for batch in batches:
            rows = []
            for text, starts in zip(batch.column("text"), batch.column("starts")):
                words = (text.as_py() or "").encode().split()
                kept = words
                if starts.is_valid:
                    gone = covered(np.asarray(starts.values), window, len(words))
                    kept = [w for w, x in zip(words, gone.tolist()) if not x]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            counts = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts[0], pa.int64()), pa.array(counts[1], pa.int64()),
                                              pa.array(counts[2], pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    rows = named.join(repeats, "doc_id", "left").unionByName(documents.where("doc_id is null").withColumn("starts", F.lit(None).cast("array<long>")))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_words long, n_removed long, kept string")

"""Find hash keys that occur more than once in a corpus, with one compact shuffle.

Keys travel in arrays, one for each bucket of the key range and chunk of text. Keys that
repeat within a chunk are settled there, and only one of them goes to their bucket. So a
very common key costs its bucket one entry per chunk, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: (ids of the chunk's documents, index of each key's document, place of the key, key, detail or None)
Keyed = Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray | None]]

#: A key that its bucket has to judge; one that is known to recur and stays silent; one known to recur that speaks for others.
_ASKS, _SILENT, _LEADS = 0, 1, 2


def recurring(table: DataFrame, keyed: Callable[[Iterator[pa.RecordBatch]], Keyed], later: bool = False) -> DataFrame:
    """(doc_id, place, key, speaks) of the keys that occur elsewhere too.

    table has doc_id; ``keyed`` turns its batches into keys. With a detail, only keys of
    equal detail count as equal. speaks then marks one key of each such class that shares
    the bare key with other classes. later: of each key, leave out the first occurrence
    by doc_id and place.
    """
    buckets = 4 * int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches):
        for ids, owners, places, keys, details in keyed(batches):
            details = np.zeros(len(keys), dtype=np.uint64) if details is None else details
            order = np.lexsort((places, _numbers(ids)[owners], keys) if later else (details, keys))
            owners, places, keys, details = owners[order], places[order], keys[order], details[order]
            again, followed = _neighbours(keys, details)
            leads = followed & ~again & (not later)
            state = np.where(again, _SILENT, np.where(leads, _LEADS, _ASKS)).astype(np.int8)
            bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            bucket = np.where(again, owners % buckets, bucket)
            order = np.lexsort((owners, bucket))
            bucket = bucket[order]
            starts = np.flatnonzero(np.diff(bucket, prepend=-1))
            ends = pa.array(np.append(starts, len(bucket)).astype(np.int32))
            lists = [ids.take(pa.array(owners[order])), pa.array(places[order].astype(np.int64)),
                     pa.array(keys[order].view(np.int64)), pa.array(details[order].view(np.int64)), pa.array(state[order])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[starts].astype(np.int32)), *(pa.ListArray.from_arrays(ends, x) for x in lists)],
                names=["bucket", "doc_id", *numbers])

    def settle(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids = pa.concat_arrays([x.column("doc_id").flatten() for x in rows])
        places, keys, details, state = (np.concatenate([x.column(n).flatten().to_numpy() for x in rows]) for n in numbers)
        asks = np.flatnonzero(state != _SILENT)
        asks = asks[np.lexsort((places[asks], _numbers(ids)[asks], keys[asks]) if later else (details[asks], keys[asks]))]
        again, followed = _neighbours(keys[asks], details[asks])
        found = again if later else again | followed | (state[asks] == _LEADS)
        head = ~again
        group = np.cumsum(np.diff(keys[asks], prepend=0) != 0)
        speaks = head & (np.bincount(group, weights=head)[group] > 1) if len(group) else head
        keep = np.concatenate([np.flatnonzero(state == _SILENT), asks[found]])
        speaks = np.concatenate([np.zeros(len(keep) - found.sum(), dtype=bool), speaks[found]])
        return pa.RecordBatch.from_arrays([ids.take(pa.array(keep)), pa.array(places[keep]), pa.array(keys[keep]), pa.array(speaks)],
                                          names=["doc_id", "place", "key", "speaks"])

    def unpack(batches):
        held, last = [], None
        for batch in batches:
            bucket = batch.column("bucket").to_numpy()
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1)).tolist()
            for start, stop in zip(cuts, [*cuts[1:], len(bucket)]):
                if held and bucket[start] != last:
                    yield settle(held)
                    held = []
                held.append(batch.slice(start, stop - start))
                last = bucket[start]
        if held:
            yield settle(held)

    numbers = ["place", "key", "detail", "state"]
    kind = table.schema["doc_id"].dataType.simpleString()
    packed = table.mapInArrow(pack, f"bucket int, doc_id array<{kind}>, place array<long>, key array<long>, detail array<long>, state array<tinyint>")
    return (packed.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(unpack, f"doc_id {kind}, place long, key long, speaks boolean"))


def _numbers(ids: pa.Array) -> np.ndarray:
    return ids.to_numpy(zero_copy_only=False)


def _neighbours(keys: np.ndarray, details: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of sorted keys: whether each equals the one before, and the one after."""
    same = (keys[1:] == keys[:-1]) & (details[1:] == details[:-1])
    return (np.append(False, same), np.append(same, False)) if len(keys) else (same, same)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """pick over each run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values


def window_minima(hashes: np.ndarray, width: int, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest of each ``width`` hashes, and the places that hold the minimum of a window inside a text.

    inside tells for each window whether it lies in one text; the others get 0. Equal
    windows choose equal places, so it is enough to compare the chosen ones.
    """
    least = _sliding(hashes, width, np.minimum)[:len(inside)]
    least = np.where(inside[:len(least)], least, np.uint64(0))
    padded = np.concatenate([np.zeros(width - 1, dtype=np.uint64), least, np.zeros(width - 1, dtype=np.uint64)])
    most = _sliding(padded, width, np.maximum)[:len(hashes)]
    return least, np.flatnonzero((hashes[:len(most)] == most) & (most > 0))

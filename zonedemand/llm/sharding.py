"""Cut a corpus into shards of near equal size that keep equal texts together.

Texts are ordered by hash. The rows of one text are an atomic group, and a shard is a run
of groups. The smallest capacity that suffices for all shards is found by binary search
with a greedy check. The check works on sums over cells of the hash range, which the
driver holds; only cells in which a cut may fall are divided further, so it sees a few
thousand sums whatever the size of the corpus, and the result is exact.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonedemand.llm.components import checked, cut

#: Bits of the hash that number the first cells, and bits added when a cell is divided.
FIRST_BITS, MORE_BITS = 12, 5
#: Rows of a shard that are numbered together.
SLOT_ROWS = 2_000


class _Cells:
    """Sums of group sizes over consecutive cells: (first key, last key + 1, size, whether it is one group, bits)."""

    def __init__(self, cells: list[tuple[int, int, int, bool, int]]):
        self.cells = sorted(cells)
        self.ends = [0, *accumulate(c[2] for c in self.cells)]
        self.total = self.ends[-1]

    def walk(self, capacity: int, shards: int, hopeful: bool) -> list[int]:
        """Where greedy shards end. hopeful: a cell of several groups can be cut anywhere."""
        at, found = 0, []
        for _ in range(shards):
            k = bisect_right(self.ends, at + capacity) - 1
            inside = hopeful and k < len(self.cells) and not self.cells[k][3]
            at = max(at, at + capacity if inside else self.ends[k])
            found.append(min(at, self.total))
        return found

    def smallest(self, shards: int, hopeful: bool) -> int:
        """The smallest capacity that suffices."""
        low, high = 0, self.total
        while low < high:
            middle = (low + high) // 2
            if self.walk(middle, shards, hopeful)[-1] >= self.total:
                high = middle
            else:
                low = middle + 1
        return low

    def cuts(self, capacity: int, shards: int) -> list[int]:
        """Keys at which shards begin, without the first, as even as the capacity allows."""
        latest, at = [], self.total
        for _ in range(shards - 1):  # from the right: where the last shards may begin at the earliest
            at = self.ends[bisect_left(self.ends, at - capacity)]
            latest.append(at)
        keys, at = [], 0
        for left in range(shards - 1, 0, -1):
            low, high = max(at, latest[left - 1]), at + capacity
            ideal = at + (self.total - at) / (left + 1)
            k = bisect_left(self.ends, ideal)
            near = min((e for e in self.ends[max(0, k - 1):k + 1] if low <= e <= high), key=lambda e: abs(e - ideal), default=None)
            at = low if near is None and ideal < low else self.ends[bisect_right(self.ends, high) - 1] if near is None else near
            k = bisect_left(self.ends, at)
            keys.append(self.cells[k][0] if k < len(self.cells) else 1 << 63)
        return keys


def shard_starts(groups: DataFrame, shards: int) -> list[int]:
    """Keys at which shards 1, 2, ... begin, from (key, size) with one row for each group.

    A key of 2**63 stands for a shard without rows.
    """
    def sums(bits: int, parents: list[int] | None, parent_bits: int) -> list[tuple[int, int, int, bool, int]]:
        rows = groups if parents is None else groups.where(F.shiftright("key", 64 - parent_bits).isin(parents))
        cell = F.shiftright("key", 64 - bits) if bits < 64 else F.col("key")
        found = rows.groupBy(cell.alias("cell")).agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
        return [(r["cell"] << 64 - bits, r["cell"] + 1 << 64 - bits, int(r["size"]), r["n"] == 1, bits) for r in found]

    cells = _Cells(sums(FIRST_BITS, None, 0))
    while True:
        low, high = cells.smallest(shards, True), cells.smallest(shards, False)
        doubtful, before = set(), 0
        for first, last in zip(cells.walk(low, shards, False), cells.walk(high, shards, True)) if low < high else ():
            a = bisect_right(cells.ends, first) - 1
            stuck = first == before
            b = a + 1 if stuck else max(a + 1, bisect_left(cells.ends, last))
            doubtful |= {k for k in range(a, min(b, len(cells.cells))) if not cells.cells[k][3]}
            before = first
            if stuck:  # a cell is larger than a shard; what follows it is known once it is divided
                break
        if not doubtful:
            return cells.cuts(high, shards)
        kept = [c for k, c in enumerate(cells.cells) if k not in doubtful]
        for bits in {cells.cells[k][4] for k in doubtful}:
            parents = [cells.cells[k][0] >> 64 - bits for k in doubtful if cells.cells[k][4] == bits]
            kept += sums(min(64, bits + MORE_BITS), parents, bits)
        cells = _Cells(kept)


def text_key(text: Column) -> Column:
    """Where a text stands in the order; a null text stands with the empty one."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text, plus 1 for its end; a null text has no bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def assign_shards(rows: DataFrame, shards: int = 16) -> DataFrame:
    """rows with shard (0 to shards - 1) and slot (0, 1, ... in each shard).

    rows has doc_id, key and size; rows with one key stay together, and the largest shard
    is as small as runs of whole groups in key order allow. An empty table gives no
    rows. Few groups can leave shards empty. Columns named shard and slot are replaced.
    """
    rows = rows.drop("shard", "slot")
    groups = cut(rows.groupBy("key").agg(F.sum("size").alias("size"), F.count("*").alias("n")))
    starts = shard_starts(groups, shards)
    shard = reduce(lambda x, y: x + y, ((F.col("key") >= k).cast("int") if k < 1 << 63 else F.lit(0) for k in starts), F.lit(0))
    total = groups.agg(F.sum("n")).first()[0] or 0
    cells = total // (shards * SLOT_ROWS) + 1
    placed = rows.withColumn("shard", shard).withColumn("_cell", F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(cells)).cast("int"))
    counts = placed.groupBy("shard", "_cell").agg(F.count("*").alias("n"))
    running = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cut(counts.select("shard", "_cell", F.coalesce(F.sum("n").over(running), F.lit(0)).alias("_offset")))
    number = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy("doc_id", "key"))
    return (placed.withColumn("_number", number).join(checked(offsets), ["shard", "_cell"])
            .withColumn("slot", (F.col("_offset") + F.col("_number") - 1).cast("long")).drop("_cell", "_number", "_offset"))


def shard_documents(documents: DataFrame, shards: int = 16) -> DataFrame:
    """documents with shard and slot; equal texts share a shard and sizes in bytes are near equal."""
    rows = documents.drop("shard", "slot").select(
        F.struct("*").alias("row"), "doc_id", text_key(F.col("text")).alias("key"), text_bytes(F.col("text")).alias("size"))
    return assign_shards(rows, shards).select("row.*", "shard", "slot")


def shard_list(documents: DataFrame, shards: int = 16) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard): where each document goes, without its text.

    law is ``bytes``: sizes are near equal. grown_shard is null, as that law doesn't keep
    documents in place when a shard is added.
    """
    rows = documents.select("doc_id", text_bytes(F.col("text")).alias("size"), text_key(F.col("text")).alias("key"),
                            F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return assign_shards(rows, shards).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                              F.lit(None).cast("int").alias("grown_shard"))

"""Exact similarity join of documents on their word shingles.

Two sets of sizes s and r with Jaccard similarity of at least t differ in at most
H = (1 - t) / (1 + t) * (s + r) shingles. The hash range is divided into segments whose
number follows from the size band of a set. A set that differs from another in H
shingles agrees with it in some segment out of any H + 1, or differs by a single
shingle in one that is allotted two units. So it is enough to look up, for each set,
the contents of its segments (and, in small sets, those contents less one shingle)
until the allotted units exceed H. Which segments are looked up is decided by cost: by
how many sets share each content. A set most of whose segments occur nowhere else is
done without a single look-up. What is found is verified on the exact shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonedemand.llm.components import connected_components, cut, written
from zonedemand.llm.recurrence import recurring
from zonedemand.llm.text import chunks, mix, shingle_sets

#: Bands of sets below this size also index each segment's content less one shingle.
SMALL = 128

#: Most documents that share a signature and are paired directly; pairs of others are sought by their differences from a hub.
CROWD = 32

#: Classes of shingles whose parities are compared before whole sets are; a multiple of 64.
PARITIES = 512

_MEMBER = ("doc_id", "n_shingles", "component")


def most_different(one, other, percent: int):
    """Most shingles in which sets of these sizes can differ and still be linked."""
    return (100 - percent) * (one + other) // (100 + percent)


def _plan(sizes: np.ndarray, guest: bool, percent: int):
    """Per set: whether it takes part in the band, the band's segment count, and the units it needs.

    Bands double in size. As a guest, a set takes part in the next band, for partners there.
    """
    band = np.frexp(np.maximum(sizes, 1))[1].astype(np.int64) - 1 + guest
    top = (np.int64(2) << band) - 1
    largest = np.minimum(sizes * 100 // percent, top)
    joins = (sizes > 0) & (largest >= (np.int64(1) << band))
    return joins, band, top // 4 + 8, most_different(sizes, largest, percent) + 1


def _segments(hashes: np.ndarray, offsets: np.ndarray, guest: bool, percent: int):
    """Rows (set, part, signature) of one chunk, with the units each set has and needs.

    part tells which of a set's units a signature belongs to. In a small set it is four
    times the segment, plus 2 for a content less one shingle, plus 1 for a guest; in
    others it is -1, or -2 for a guest, as each signature is a segment of its own.
    """
    sizes = np.diff(offsets)
    joins, band, segments, need = _plan(sizes, guest, percent)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    if guest:
        inside = joins[owner]
        hashes, owner = hashes[inside], owner[inside]
    units = np.zeros(len(sizes), dtype=np.int64)
    if not len(hashes):
        none = np.zeros(0, dtype=np.int64)
        return none, none, none.view(np.uint64), units, need
    segment = ((hashes >> np.uint64(32)) * segments[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    first = np.append(True, (owner[1:] != owner[:-1]) | (segment[1:] != segment[:-1]))
    starts = np.flatnonzero(first)
    spread = mix(hashes + np.uint64(0x632BE59BD9B4E019))
    content = np.add.reduceat(spread, starts)
    sets, place = owner[starts], segment[starts]
    salt = mix((band[sets] << 40 | place).astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    small = ((np.int64(1) << band) < SMALL)[sets]
    use = np.ones(len(sets), dtype=bool)
    if guest:
        # Only a guest looks up here, so of many segments it needs no more than a few to choose from.
        rank = np.arange(len(sets)) - np.searchsorted(sets, sets)
        use = small | (rank < need[sets] * 6 // 5 + 2)
    rows = [(sets[use], np.where(small, place * 4 + guest, -1 - guest)[use], mix(content + salt)[use])]
    units += np.bincount(sets[use], minlength=len(sizes))
    many = (np.diff(np.append(starts, len(hashes))) > 1) & small
    units += np.bincount(sets[many], minlength=len(sizes))
    of = np.cumsum(first) - 1
    less = many[of]
    of = of[less]
    rows.append((sets[of], place[of] * 4 + 2 + guest, mix(content[of] - spread[less] + salt[of])))
    sets, parts, signatures = (np.concatenate(x) for x in zip(*rows))
    return sets, parts, signatures, units, need


def _text_chunks(batches: Iterator[pa.RecordBatch], shingle: int):
    for batch in batches:
        ids, texts = batch.column("doc_id"), batch.column("text")
        for start, stop, data, offsets in chunks(texts):
            yield ids.slice(start, stop - start), *shingle_sets(data, offsets, shingle)


def _profiles(documents: DataFrame, shingle: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, print_a, print_b, units, need): one row per row of documents.

    units and need hold a value for the set's own band and one for the next band.
    """
    def run(batches):
        for ids, hashes, offsets in _text_chunks(batches, shingle):
            sizes = np.diff(offsets)
            sums = [np.append(np.uint64(0), np.cumsum(mix(hashes + np.uint64(seed)))) for seed in (1, 2)]
            out = [ids, pa.array(sizes)] + [pa.array((x[offsets[1:]] - x[offsets[:-1]]).view(np.int64)) for x in sums]
            for guest in (False, True):
                *_, units, need = _segments(hashes, offsets, guest, percent)
                out += [pa.array(units), pa.array(need)]
            yield pa.RecordBatch.from_arrays(out, names=names)

    names = ["doc_id", "n_shingles", "print_a", "print_b", "units_0", "need_0", "units_1", "need_1"]
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{x} long" for x in names[1:]))


def _shared_signatures(documents: DataFrame, shingle: int, percent: int) -> DataFrame:
    """(doc_id, part, signature) of the segments whose content occurs in other rows too."""
    def keyed(batches):
        for ids, hashes, offsets in _text_chunks(batches, shingle):
            both = (_segments(hashes, offsets, guest, percent)[:3] for guest in (False, True))
            yield ids, *(np.concatenate(x) for x in zip(*both)), None

    return recurring(documents, keyed).select("doc_id", F.col("place").alias("part"), F.col("key").alias("signature"))


def _sets(documents: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, shingles, parity): the sorted shingle hashes, and for each of ``PARITIES`` classes of them whether its count is odd."""
    def run(batches):
        for ids, hashes, offsets in _text_chunks(batches, shingle):
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(hashes.view(np.int64)))
            owner = np.repeat(np.arange(len(ids)), np.diff(offsets))
            odd = np.bincount(owner * PARITIES + (hashes % np.uint64(PARITIES)).astype(np.int64), minlength=len(ids) * PARITIES) & 1
            words = np.packbits(odd.astype(np.uint8)).view(np.int64)
            parity = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1, dtype=np.int32) * (PARITIES // 64)), pa.array(words))
            yield pa.RecordBatch.from_arrays([ids, lists, parity], names=["doc_id", "shingles", "parity"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(run, f"doc_id {kind}, shingles array<long>, parity array<long>")


def _lookups(postings: DataFrame, heads: DataFrame) -> DataFrame:
    """The postings (doc_id, signature) that have to be looked up, chosen by cost.

    Units whose content no other set has cost nothing and are taken first; the rest of
    the units that a set needs are those that the fewest sets share.
    """
    shared = postings.groupBy("signature").agg(F.count("*").alias("n")).where("n > 1")
    small = F.col("part") >= 0
    rows = postings.join(shared, "signature").withColumns({
        "band": F.when(small, F.col("part").bitwiseAND(1)).otherwise(-1 - F.col("part")),
        "second": small & (F.col("part").bitwiseAND(2) > 0),
        "segment": F.when(small, F.shiftright("part", 2)).otherwise(F.col("signature"))})
    costs = rows.groupBy("doc_id", "band", "segment").agg(
        F.sum(F.when(~F.col("second"), F.col("n"))).alias("one"), F.when(F.max("second"), F.sum("n")).alias("two"))
    units = costs.select("doc_id", "band", "segment", F.posexplode(F.array("one", "two")).alias("unit", "cost")).where("cost is not null")
    held = units.groupBy("doc_id", "band").agg(F.count("*").alias("held"))
    short = F.when(F.col("band") == 0, F.col("need_0") - F.col("units_0")).otherwise(F.col("need_1") - F.col("units_1"))
    budgets = held.join(heads, "doc_id").select("doc_id", "band", (short + F.col("held")).alias("budget")).where("budget > 0")
    rank = F.row_number().over(Window.partitionBy("doc_id", "band").orderBy("cost", "unit", "segment"))
    chosen = (units.join(budgets, ["doc_id", "band"]).withColumn("rank", rank).where("rank <= budget")
              .groupBy("doc_id", "band", "segment").agg(F.max("unit").alias("last")))
    return (rows.join(chosen, ["doc_id", "band", "segment"]).where(F.col("second").cast("int") <= F.col("last"))
            .select("doc_id", "signature").distinct())


def _plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) that parities don't rule out: sets differ in at least as many shingles as parities."""
    facts = sets.select("doc_id", "parity", F.size("shingles").alias("n"))
    both = (pairs.join(facts.select(F.col("doc_id").alias("a"), F.col("parity").alias("x"), F.col("n").alias("n_x")), "a")
            .join(facts.select(F.col("doc_id").alias("b"), F.col("parity").alias("y"), F.col("n").alias("n_y")), "b"))
    differ = sum((F.bit_count(F.col("x")[k].bitwiseXOR(F.col("y")[k])) for k in range(PARITIES // 64)), F.lit(0))
    return both.where(differ * (100 + percent) <= (100 - percent) * (F.col("n_x") + F.col("n_y"))).select("a", "b").distinct()


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose shingle sets are similar enough."""
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b"))
    common = F.size(F.array_intersect("x", "y"))
    return both.where(common * (100 + percent) >= percent * (F.size("x") + F.size("y"))).select("a", "b")


def _joined(groups: DataFrame, pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The groups (node, component) after linking those pairs that are similar."""
    links = cut(_verified(pairs, sets, percent))
    if links.isEmpty():
        return groups
    return connected_components(links.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def _pairs(both: DataFrame, percent: int) -> DataFrame:
    """Distinct (a, b) from rows that hold two documents, if unjoined and of sizes that can be linked."""
    sizes = [F.col("n_shingles"), F.col("other_n_shingles")]
    return (both.where((F.col("component") != F.col("other_component")) & (F.least(*sizes) * 100 >= F.greatest(*sizes) * percent))
            .select(F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b")).distinct())


def _difference_keys(batches: Iterator[pa.RecordBatch]):
    """What sets documents apart from a hub, as keys that differ from hub to hub; places count from 0."""
    for batch in batches:
        apart = batch.column("apart")
        counts = apart.value_lengths().to_numpy()
        owners = np.repeat(np.arange(len(counts)), counts)
        places = np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)
        salt = mix(batch.column("salt").to_numpy().view(np.uint64))
        yield batch.column("doc_id"), owners, places, mix(apart.flatten().to_numpy().view(np.uint64) + salt[owners]), None


def _crowd_pairs(crowd: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) among the many members of a hub that may be similar: (hub, hub_component, doc_id, n_shingles, component).

    Members that are similar to their hub are paired with it, which joins them up. Of any
    other pair one at least is not similar to it. Two such documents are similar only if they share a part of what
    sets them apart from the hub, of at least ``common`` shingles. So they share one among
    their first differences in any fixed order. Shingles that the hub lacks come first, as
    these are rare: copies that were each changed in their own way never meet.
    """
    both = (crowd.join(sets.select("doc_id", F.col("shingles").alias("own")), "doc_id")
            .join(sets.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("base")), "hub"))
    apart = F.concat(F.array_sort(F.array_except("own", "base")), F.array_sort(F.array_except("base", "own")))
    rows = both.select("hub", "hub_component", "doc_id", "component", F.size("own").alias("n_shingles"), apart.alias("apart"), F.size(F.array_except("own", "base")).alias("added"),
                       F.size("base").alias("hub_size")).withColumn("distance", F.size("apart"))
    similar = F.col("distance") * (100 + percent) <= (100 - percent) * (F.col("n_shingles") + F.col("hub_size"))
    # With a document that is not similar to the hub, any other shares more than this part of its differences.
    least = F.floor(F.col("distance") * percent / (100 + percent))
    # Similar documents differ in at most a fixed part of their size, and so do their distances.
    first = F.least(F.col("distance"), F.floor(F.col("n_shingles") * (100 - percent) / percent) + 1)

    # Stored, so that the sets moved to get here are off the disks before differences are matched.
    rows = written(rows.withColumns({"apart": F.slice("apart", F.lit(1), first.cast("int")), "first": first, "least": least, "similar": similar}), "differences")
    first, least = F.col("first"), F.col("least")

    seeks = (F.col("component") != F.col("hub_component")) & ~F.col("similar")
    offered = F.least(first, F.col("distance") - least)
    # Most differences are a document's own. Only those that others share are matched one by one.
    sent = rows.select(F.struct("hub", "doc_id").alias("doc_id"), F.xxhash64("hub").alias("salt"),
                       F.slice("apart", F.lit(1), F.when(seeks, first).otherwise(offered).cast("int")).alias("apart"))
    shared = recurring(sent, _difference_keys).select("doc_id.*", F.col("place").alias("rank"), F.col("key").alias("difference"))
    shared = written(shared.join(rows.drop("apart"), ["hub", "doc_id"]), "shared-differences")
    unjoined = rows.where("component <> hub_component")
    seekers = shared.where(seeks).select("hub", *_MEMBER, "distance", "added", "rank", "difference")
    partners = shared.where(F.col("rank") < offered).select("hub", "difference", *(F.col(c).alias(f"other_{c}") for c in (*_MEMBER, "distance", "added", "rank")))
    different = F.floor((100 - percent) * (F.col("n_shingles") + F.col("other_n_shingles")) / (100 + percent))
    common = F.ceil((F.col("distance") + F.col("other_distance") - different) / 2)
    # From the first shared difference on, no more can be shared than the shorter rest has: of what the hub lacks, and of what only it has.
    lacked = F.least(F.col("distance") - F.col("added"), F.col("other_distance") - F.col("other_added"))
    most = F.when(F.col("rank") < F.col("added"), F.least(F.col("added") - F.col("rank"), F.col("other_added") - F.col("other_rank")) + lacked).otherwise(
        F.least(F.col("distance") - F.col("rank"), F.col("other_distance") - F.col("other_rank")))
    near = most >= common
    found = _plausible(cut(_pairs(seekers.join(partners, ["hub", "difference"]).where(near), percent)), sets, percent)
    return found.unionByName(unjoined.where("similar").select(F.least("hub", "doc_id").alias("a"), F.greatest("hub", "doc_id").alias("b")))


def similar_documents(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id): groups of documents linked by similar shingle sets.

    documents has doc_id and text; other columns are ignored. Texts are lower-cased (A-Z)
    and cut into words. Two documents link when their sets of ``shingle`` consecutive
    words have a Jaccard similarity of at least ``percent`` (51 to 100) in a hundred.
    component_id is the smallest doc_id reachable by links, the document's own included.
    A null text or one without words has an empty set and links with nothing. A row
    without doc_id is returned with a null component. Rows that share a doc_id count as
    one document that has each of the texts.
    """
    documents = documents.select("doc_id", "text")
    profiles = cut(_profiles(documents, shingle, percent))
    prints = ["print_a", "print_b", "n_shingles"]
    leaders = profiles.where("n_shingles > 0").groupBy(*prints).agg(F.min("doc_id").alias("leader"))
    # Equal sets are represented by one document, so copies are done with here.
    heads = (profiles.join(leaders.select(*prints, F.col("leader").alias("doc_id")), [*prints, "doc_id"])
             .drop("print_a", "print_b").dropDuplicates(["doc_id"]))
    postings = written(_shared_signatures(documents, shingle, percent).join(heads.select("doc_id"), "doc_id", "left_semi").distinct(), "postings")
    lookups = written(_lookups(postings, heads), "lookups")
    members = written(postings.select("doc_id", "signature").join(lookups.select("signature").distinct(), "signature", "left_semi").distinct(), "members")
    sets = written(_sets(documents.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), shingle), "shingle-sets")
    # How many signatures a document shares with others: most in the text that the copies of a group stem from.
    shared = members.join(members.groupBy("signature").agg(F.count("*").alias("n")), "signature").groupBy("doc_id").agg(F.sum("n").alias("degree"))
    facts = cut(heads.select("doc_id", "n_shingles").join(shared, "doc_id"))
    groups = facts.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("component")).limit(0)

    def labelled(table: DataFrame) -> DataFrame:
        known = facts.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        return table.join(known.withColumn("component", F.coalesce("component", "doc_id")), "doc_id")

    # First the members of each signature are held against one of them: the best connected,
    # then one of a few others. That joins up near copies with pairs in proportion to their number.
    # Parities rule out most of those that aren't similar before any set is moved.
    others = [F.col(c).alias(f"other_{c}") for c in _MEMBER]
    tried = None
    for order in (F.struct("degree", "doc_id"), F.xxhash64("doc_id", F.pmod("signature", F.lit(8)))):
        found = labelled(members)
        centres = found.groupBy("signature").agg(F.max_by(F.struct(*others), order).alias("centre"), F.min("component").alias("low"), F.max("component").alias("high"))
        stars = cut(_pairs(found.join(centres.where("low < high"), "signature").select(*_MEMBER, "centre.*"), percent))
        tried = stars if tried is None else tried.unionByName(stars)
        groups = _joined(groups, _plausible(stars, sets, percent), sets, percent)

    # Then everything that has to be looked up and isn't joined up yet.
    found = labelled(members)
    hub = F.max_by(F.struct(F.struct("degree", "doc_id").alias("hub"), F.col("component").alias("hub_component")), F.struct("degree", "doc_id"))
    mixed = cut(found.groupBy("signature").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"), hub.alias("hub"))
                .where("low < high").select("signature", "n", "hub.*"))
    seekers = labelled(lookups).join(mixed.where(F.col("n") <= CROWD).select("signature"), "signature")
    rest = _pairs(seekers.join(found.select("signature", *others), "signature"), percent)
    looked_up = mixed.where(F.col("n") > CROWD).join(lookups.select("signature").distinct(), "signature", "left_semi")
    # One hub stands for all those of its component, so a document is held against each component once.
    hubs = looked_up.groupBy("hub_component").agg(F.max("hub")["doc_id"].alias("hub"))
    looked_up = looked_up.select("signature", "hub_component").join(hubs, "hub_component")
    crowd = found.join(looked_up, "signature").select("hub", "hub_component", *_MEMBER).distinct()
    rest = cut(rest.unionByName(_crowd_pairs(crowd, sets, percent)).distinct().join(tried, ["a", "b"], "left_anti"))
    groups = _joined(groups, rest, sets, percent)

    named = profiles.select("doc_id", *prints).join(leaders, prints, "left")
    named = named.join(groups.withColumnRenamed("node", "leader"), "leader", "left")
    best = F.coalesce("component", "leader", "doc_id")
    labels = named.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), best).alias("component_id"))
    return labels

"""Find lines that nearly repeat each other and keep one of each group.

A line's signature holds the smallest hashes of its character shingles. Of these it takes
the ones that begin with certain characters, which near copies have in equal places, and
where such are few, those at every position, so that it covers text of any script and
separators. Each value is a band of its own. Two lines are candidates when they share two
of them, as one is often shared by chance, through a single phrase. Parities of the shingles rule out most candidates that are not similar; the rest
are verified by the Jaccard similarity of all their character shingles. Links are joined up
by distributed union-find, and the earliest line of each component is kept.

The lines of a band are first held against one of them, which joins up large groups of
near copies with few pairs, and then against each other where they are not joined up yet.
Of the lines in very crowded bands, only those that share one of their rarest shingles are compared.
That loses no link: similar sets can't differ in all of these.

Signatures are samples, so a pair close to the least similarity can be missed. They use
longer shingles than the similarity does, as short ones are shared by most lines; long
lines that mix very few characters in ever new order have equal sets of short shingles
but few long ones in common, and can be missed too.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonedemand.llm.components import connected_components, cut, written

#: Characters of the shingles in signatures, and of those added for lines with few different ones.
LONG, SHORT = 16, 8

#: Values of a signature from each length of shingles, and how many short ones make the similarity's own unnecessary.
BANDS, ENOUGH = 12, 5

#: Values shared with other lines from which on a line is compared without asking whether two of them are shared with the same one.
MANY = 6

#: Characters that shingles in signatures begin with: about one in six of most Latin text and numbers, and all of other scripts.
ANCHORS = r"[16EMTUemu[^\x00-\xFF]]"

#: Fewest characters that begin a shingle, as one in so many; lines with fewer take shingles at every position.
SPARSE = 24

#: Most lines of a band and size class whose parities are all compared with each other; for more, their shingles take less time.
CROWD = 2_000

#: Classes of shingles whose parities are compared before whole sets are; a multiple of 64.
PARITIES = 1024

_MEMBER = ("line_key", "size", "component")
_OTHER = tuple(f"{c} as other_{c}" for c in _MEMBER)


def lines(documents: DataFrame) -> DataFrame:
    """(doc_id, line_no, line, line_key): every line of every text, numbered from 0; a null text has none."""
    cut_up = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return cut_up.withColumn("line_key", F.when(F.trim("line") != "", F.xxhash64("line")))


def _runs(line: Column, size: int) -> Column:
    """Every run of ``size`` characters, repeated ones too; a shorter line is a single one."""
    return F.when(F.char_length(line) < size, F.array(line)).otherwise(
        F.regexp_extract_all(line, F.lit(f"(?s)(?=(.{{{size}}}))"), F.lit(1)))


def _shingles(line: Column, size: int) -> Column:
    """Hashes of the different runs of ``size`` characters."""
    # Four bytes for every character, so that each run is found without reading those before it. An array of one encodes the line once.
    starts = F.sequence(F.lit(0), F.greatest(F.char_length(line) - size, F.lit(0)))
    return F.array_distinct(F.transform(F.array(F.encode(line, "UTF-32")), lambda x: F.transform(
        starts, lambda k: F.xxhash64(F.substring(x, k * 4 + 1, F.lit(4 * size)))))[0])


def _bands(line: Column, shingle: int) -> Column:
    """The smallest hashes of the line's shingles; short and repetitive lines add those of shorter ones."""
    def least(runs: Column) -> Column:
        return F.slice(F.sort_array(F.array_distinct(F.transform(runs, lambda x: F.xxhash64(x)))), 1, BANDS)

    def extended(hashes: Column, enough: int, more: Column) -> Column:
        # An array of one, so that the hashes are computed once.
        return F.transform(F.array(hashes), lambda x: F.when(F.size(x) < enough, F.concat(x, more)).otherwise(x))[0]

    every = extended(least(_runs(line, LONG)), BANDS, extended(least(_runs(line, SHORT)), ENOUGH, least(_runs(line, shingle))))
    anchored = F.regexp_extract_all(line, F.lit(f"(?s)(?=({ANCHORS}.{{{LONG - 1}}}))"), F.lit(1))
    some = F.transform(F.array(anchored), lambda x: F.when(F.size(x) * SPARSE >= F.char_length(line), least(x)).otherwise(F.array().cast("array<long>")))[0]
    # A line of one shingle shares a single value with its like, so very few values are given twice.
    return F.transform(F.array(F.array_distinct(extended(some, BANDS, every))), lambda x: F.when(
        F.size(x) < 4, F.concat(x, F.transform(x, lambda y: F.bitwise_not(y)))).otherwise(x))[0]


def _shared(values: DataFrame, key: str) -> DataFrame:
    """Those distinct rows (line_key, ``key``) whose key other lines have too."""
    # Both sides use the same shuffle.
    values = values.repartition(key)
    several = values.groupBy(key).agg(F.min("line_key").alias("low"), F.max("line_key").alias("high")).where("low < high").select(key)
    return values.join(several.hint("shuffle_hash"), key).select("line_key", key).distinct()


def _candidates(bands: DataFrame) -> DataFrame:
    """(line_key) of all lines that share two bands with one other line, and few more.

    Lines with few shared bands are matched by pairs of these. Those with many would have
    too many pairs: they all count, and so do lines that share any two bands with them.
    """
    own = bands.groupBy("line_key").agg(F.sort_array(F.collect_list("band")).alias("bands")).where(F.size("bands") > 1)
    own = written(own, "lines-by-bands")
    many, few = own.where(F.size("bands") >= MANY), own.where(F.size("bands") < MANY)
    twos = F.flatten(F.transform("bands", lambda x: F.transform(F.filter("bands", lambda y: y > x), lambda y: F.xxhash64(x, y))))
    alike = _shared(few.select("line_key", F.explode(twos).alias("two")), "two")
    common = many.select(F.explode("bands").alias("band")).distinct()
    near = few.select("line_key", F.explode("bands").alias("band")).join(common, "band").groupBy("line_key").count().where("count > 1")
    return many.select("line_key").unionByName(alike.select("line_key")).unionByName(near.select("line_key")).distinct()


def _sketches(needed: DataFrame, shingle: int) -> DataFrame:
    """(line_key, size, parity): the number of different shingles, and for each of ``PARITIES`` classes of them whether it is odd."""
    # Every line has a shingle; the outer form spares a filter that would compute them all twice. Made in a step of their own, they take half the time.
    hashes = needed.select("line_key", _shingles(F.col("line"), shingle).alias("parts")).select("line_key", F.explode_outer("parts").alias("part"))
    bit, word = F.expr("shiftleft(1L, cast(part & 63 as int))"), F.shiftright("part", 6).bitwiseAND(PARITIES // 64 - 1)
    words = [F.bit_xor(F.when(word == k, bit).otherwise(F.lit(0).cast("long"))).alias(f"w{k}") for k in range(PARITIES // 64)]
    return hashes.groupBy("line_key").agg(F.count("*").cast("int").alias("size"), *words).select(
        "line_key", "size", F.array(*(f"w{k}" for k in range(PARITIES // 64))).alias("parity"))


def _classes(size: Column, percent: int) -> Column:
    """The size class of a set and the next one; any two sets that can be linked have one in common."""
    own = F.floor(F.log(size) / (math.log(100 / percent) + 1e-9))
    return F.array(own, own + 1)


def _rare_shingles(members: DataFrame, needed: DataFrame, shingle: int, percent: int) -> DataFrame:
    """(line_key, size, component, part): the shingles of each line that are rarest among these lines.

    Similar sets share at least ``percent`` in a hundred of either one, so they share one
    of the first shingles, in any fixed order, that exceed the rest. Those that only lines
    of one component have are left out.
    """
    parts = written(needed.join(members, "line_key").select(*_MEMBER, F.explode_outer(_shingles(F.col("line"), shingle)).alias("part")), "crowded-shingles")
    counts = parts.groupBy("part").agg(F.count("*").alias("held"), F.min("component").alias("low"), F.max("component").alias("high"))
    shared = parts.join(counts.where("held > 1"), "part")
    # Shingles that no other line has come first, so only their number matters.
    own = F.col("size") - F.count("*").over(Window.partitionBy("line_key"))
    rank = own + F.row_number().over(Window.partitionBy("line_key").orderBy("held", "part"))
    first = F.col("size") - F.ceil(F.col("size") * percent / 100 - 1e-9) + 1
    return written(shared.withColumn("rank", rank).where((F.col("rank") <= first) & (F.col("low") < F.col("high"))).select(*_MEMBER, "part"), "rare-shingles")


def _pairs(both: DataFrame, percent: int) -> DataFrame:
    """Distinct (a, b) from rows that hold two lines, if their numbers of shingles allow a link."""
    sizes = [F.col("size"), F.col("other_size")]
    return (both.where((F.col("line_key") != F.col("other_line_key")) & (F.least(*sizes) * 100 >= F.greatest(*sizes) * percent))
            .select(F.least("line_key", "other_line_key").alias("a"), F.greatest("line_key", "other_line_key").alias("b")).distinct())


def _may_link(x: str, y: str, n_x: str, n_y: str, percent: int) -> Column:
    """Whether parities x and y of sets of n_x and n_y shingles allow a link: sets differ in at least as many shingles as parities."""
    differ = sum((F.bit_count(F.col(x)[k].bitwiseXOR(F.col(y)[k])) for k in range(PARITIES // 64)), F.lit(0))
    return differ * (100 + percent) <= (100 - percent) * (F.col(n_x) + F.col(n_y))


def _plausible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) that parities don't rule out."""
    both = (pairs.join(sketches.select(F.col("line_key").alias("a"), F.col("parity").alias("x"), F.col("size").alias("n_x")), "a")
            .join(sketches.select(F.col("line_key").alias("b"), F.col("parity").alias("y"), F.col("size").alias("n_y")), "b"))
    return both.where(_may_link("x", "y", "n_x", "n_y", percent)).select("a", "b")


def _paired(members: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The lines of each band with those of other components that parities don't rule out, every two lines once."""
    own = members.groupBy("line_key").agg(F.collect_list("band").alias("bands"))
    members = members.join(own, "line_key").join(sketches.select("line_key", "parity"), "line_key")
    both = members.join(members.selectExpr("band", *_OTHER, "parity as other_parity", "bands as other_bands"), "band")
    # Near copies share many bands; they are paired in the first of these only.
    return both.where(F.expr("line_key < other_line_key and component <> other_component")
                      & _may_link("parity", "other_parity", "size", "other_size", percent)
                      & (F.col("band") == F.array_min(F.array_intersect("bands", "other_bands"))))


def _links(pairs: DataFrame, needed: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Those pairs (a, b) whose sets of shingles are similar enough."""
    # A pair is a short row with much work, so that all cores get some of them.
    pairs = cut(pairs).repartition(pairs.sparkSession.sparkContext.defaultParallelism)
    both = (pairs.join(needed.select(F.col("line_key").alias("a"), F.col("line").alias("x")), "a")
            .join(needed.select(F.col("line_key").alias("b"), F.col("line").alias("y")), "b"))
    # The sets are made after the joins, which move short lines instead, and once for each pair.
    sets = F.array(F.struct(_shingles(F.col("x"), shingle).alias("x"), _shingles(F.col("y"), shingle).alias("y")))
    alike = F.exists(sets, lambda s: F.size(F.array_intersect(s["x"], s["y"])) * (100 + percent) >= percent * (F.size(s["x"]) + F.size(s["y"])))
    return both.where(alike).select("a", "b")


def similar_lines(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, line_no, component_id, kept): groups of lines that are equal or nearly so.

    documents has doc_id and text; other columns are ignored. Lines link when their sets of
    ``shingle`` characters have a Jaccard similarity of at least ``percent`` in a hundred.
    component_id is the smallest line hash reachable by links, and the first line of a
    component, by doc_id and number, is kept. Blank lines are kept and have a null
    component. A null text has no lines.
    """
    rows = lines(documents.select("doc_id", "text"))
    texts = rows.where("line_key is not null")
    # Equal lines count once from here on.
    # Every line here has a band, so the outer form loses nothing; it spares a filter that would compute all bands twice.
    bands = written(_shared(texts.select("line_key", _bands(F.col("line"), shingle).alias("bands")).select("line_key", F.explode_outer("bands").alias("band")), "band"), "shared-bands")
    compared = written(_candidates(bands), "compared-lines")
    needed = written(texts.join(compared, "line_key", "left_semi").groupBy("line_key").agg(F.min("line").alias("line")), "lines")
    sketches = written(_sketches(needed, shingle), "line-sketches")
    members = bands.join(sketches.select("line_key", "size"), "line_key").select(
        "line_key", "size", F.explode(_classes(F.col("size"), percent)).alias("class"), "band").select("line_key", "size", F.xxhash64("band", "class").alias("band"))
    members = written(members.join(_shared(members.select("line_key", "band"), "band"), ["line_key", "band"]).select("line_key", "size", "band"), "band-members")

    # The centre is the line that shares most with others: of near copies, the one that the rest stem from.
    met = members.join(members.groupBy("band").agg(F.count("*").alias("n")), "band").groupBy("line_key").agg(F.sum("n").alias("met"))
    centres = cut(members.join(met, "line_key").groupBy("band").agg(F.max_by(F.struct("line_key", "size"), F.struct("met", "line_key")).alias("centre")))
    stars = members.join(centres, "band").select("line_key", "size", F.col("centre.line_key").alias("other_line_key"), F.col("centre.size").alias("other_size"))
    groups = cut(connected_components(_links(_plausible(_pairs(stars, percent), sketches, percent), needed, shingle, percent)).withColumnRenamed("node", "line_key"))

    found = members.join(groups, "line_key", "left").withColumn("component", F.coalesce("component", "line_key"))
    mixed = found.groupBy("band").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    # All pairs with the centre have been compared.
    rest = cut(found.join(mixed.where("low < high and n > 2"), "band").join(centres, "band").where("line_key <> centre.line_key").select("band", "n", *_MEMBER))
    pairs = _paired(rest.where(F.col("n") <= CROWD).select("band", *_MEMBER), sketches, percent)
    crowd = _rare_shingles(rest.where(F.col("n") > CROWD).select(*_MEMBER).distinct(), needed, shingle, percent)
    crowd_pairs = crowd.join(crowd.selectExpr("part", *_OTHER), "part").where("line_key < other_line_key and component <> other_component")
    crowd_pairs = _plausible(_pairs(crowd_pairs, percent), sketches, percent)
    more = cut(_links(_pairs(pairs, percent).unionByName(crowd_pairs).distinct(), needed, shingle, percent))
    if not more.isEmpty():
        groups = connected_components(more.unionByName(groups.select(F.col("line_key").alias("a"), F.col("component").alias("b")))).withColumnRenamed("node", "line_key")

    named = rows.select("doc_id", "line_no", "line_key").join(groups, "line_key", "left").select(
        "doc_id", "line_no", F.coalesce("component", "line_key").alias("component_id"))
    first = named.where("component_id is not null").groupBy("component_id").agg(F.min(F.struct("doc_id", "line_no")).alias("first"))
    return named.join(first, "component_id", "left").select(
        "doc_id", "line_no", "component_id",
        (F.col("component_id").isNull() | F.struct("doc_id", "line_no").eqNullSafe(F.col("first"))).alias("kept"))


def without_similar_lines(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, text): each text with its kept lines only; texts without any are empty."""
    kept = similar_lines(documents, shingle, percent).where("kept").select("doc_id", "line_no")
    rows = lines(documents.select("doc_id", "text")).join(kept, ["doc_id", "line_no"], "left_semi")
    texts = rows.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("rows"))
    return documents.select("doc_id").join(texts.select("doc_id", F.array_join("rows.line", "\n").alias("text")), "doc_id", "left").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))

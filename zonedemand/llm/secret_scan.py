"""Find credentials in text with one automaton for all rules."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonedemand.llm.automaton import SEPARATOR, Automaton
from zonedemand.llm.text import chunks


@dataclass(frozen=True)
class Rule:
    """A kind of credential. least: characters that ``group`` must have for a match to count."""

    kind: str
    expression: bytes
    least: int = 0
    group: int = 0


#: Passwords and keys assigned in text, cloud access keys, long hexadecimal strings, then tokens of well-known form.
RULES = (
    Rule("assign", rb"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", rb"AKIA[A-Z0-9]+", 20),
    Rule("hex", rb"[0-9a-f]{24,}", 24),
    Rule("github", rb"gh[opsu]_[A-Za-z0-9]+", 40),
    Rule("slack", rb"xox[abprs]-[A-Za-z0-9-]+", 15),
    Rule("google", rb"AIza[A-Za-z0-9_-]+", 39),
    Rule("private_key", rb"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def _spans(data: bytes, rule: Rule, pattern: re.Pattern, hits: np.ndarray) -> list[tuple[int, int]]:
    """Leftmost matches without overlap, given where matches can end."""
    found, at, k = [], 0, 0
    while k < len(hits):
        match = pattern.search(data, at)
        if not match:
            break
        at = match.end()
        if len(match[rule.group]) >= rule.least:
            found.append(match.span())
        k = int(np.searchsorted(hits, at))
    return found


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, secrets): for each document its matches (kind, start, stop), by start, then rule.

    documents has doc_id and text; other columns are ignored. start and stop count code
    points. Matches of one rule are leftmost and don't overlap; one that is too short is
    dropped, but what it covers is not searched again. Those of different rules can
    overlap. The automaton tells where matches end, and only texts with such a place are
    searched for where they begin. A null text is empty; every row gives one row.
    """
    automaton = Automaton([r.expression for r in rules])
    patterns = [re.compile(r.expression) for r in rules]

    def run(batches):
        for batch in batches:
            for start, stop, data, offsets in chunks(batch.column("text")):
                apart = np.insert(data, offsets[1:], SEPARATOR)
                begins = offsets[:-1] + np.arange(stop - start)
                accepted = automaton.accepts[automaton.states(apart)]
                places = np.flatnonzero(accepted)
                owners = np.searchsorted(begins, places, side="right") - 1
                found = [[] for _ in range(stop - start)]
                for k in np.unique(owners).tolist():
                    text = data[offsets[k]:offsets[k + 1]].tobytes()
                    own = places[slice(*np.searchsorted(owners, [k, k + 1]))]
                    for n, (rule, pattern) in enumerate(zip(rules, patterns)):
                        hits = own[accepted[own] >> n & 1 > 0] - begins[k] + 1
                        found[k] += [(a, n, b) for a, b in _spans(text, rule, pattern, hits)]
                    if found[k]:
                        point = np.append(0, np.cumsum(np.frombuffer(text, dtype=np.uint8) & 0xC0 != 0x80))
                        found[k] = [{"kind": rules[n].kind, "start": int(point[a]), "stop": int(point[b])} for a, n, b in sorted(found[k])]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, stop - start), pa.array(found, kind)], names=["doc_id", "secrets"])

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))
    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, secrets array<struct<kind string, start long, stop long>>")


def secret_digest(documents: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans): counts and places, without the secrets."""
    base = ("assign", "access", "hex")
    listed = lambda rows: F.array_join(F.transform(rows, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(documents).select(
        "doc_id", *map(count, base), F.sha2(listed(F.filter("secrets", lambda x: x["kind"].isin(*base))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))

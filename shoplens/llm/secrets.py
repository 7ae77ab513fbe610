"""Credentials in texts: single secrets, and the parts that belong to one.

Some kinds are reported wherever they stand: labelled values, access key ids
and long hexadecimal strings. Others are too common to report alone: account
names, addresses of services, and long random strings without a label. Such a
weak candidate is reported only if a part that completes it stands within
``REACH`` characters in the same document: an identifier or an address needs a
secret, an unlabelled secret needs an identifier or an address.

The parts are matched up like in an interval join of sorted inputs: one sweep
over the parts of a document in each direction remembers where each role was
last seen, so no pairs are formed. Everything is column expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REACH = 200
IDENTIFIER, SECRET, ADDRESS = "identifier", "secret", "address"
COMPLEMENTS = {IDENTIFIER: (SECRET,), SECRET: (IDENTIFIER, ADDRESS), ADDRESS: (SECRET,)}
FAR = -(1 << 40)
#: 32 to 128 characters of Base64 with a digit and letters of both cases. After a
#: dot or two slashes it is more likely the rest of an address, unless it has the 40
#: characters of a common kind of key.
RANDOM = (
    r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]{0,127}[0-9])(?=[a-z0-9+/]{0,127}[A-Z])(?=[A-Z0-9+/]{0,127}[a-z])"
    r"(?:[A-Za-z0-9+/]{40}|(?<!\.)(?!//)[A-Za-z0-9+/]{32,128}={0,2})(?![A-Za-z0-9+/])"
)


class Kind(NamedTuple):
    name: str
    pattern: str
    role: str
    weak: bool = False
    #: Least length of the pattern's second group; shorter matches are dropped.
    value_length: int = 0


KINDS = (
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", SECRET, value_length=6),
    Kind("access", "AKIA[A-Z0-9]{16,}", IDENTIFIER),
    Kind("hex", "[0-9a-f]{24,}", SECRET),
    Kind("account", r"""(?i:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", IDENTIFIER, weak=True),
    Kind("endpoint", r"""(?i:https?|ftp|s3|postgres|postgresql|mysql|mongodb|redis|amqp)://[^\s"'<>]{4,}""", ADDRESS, weak=True),
    Kind("key", RANDOM, SECRET, weak=True),
)
SPAN = "struct<start:long,rank:int,end:long>"
#: Growing an array copies it, so results are gathered for so many items at a time.
SLICE = 256


def _running(items: Column, state: dict[str, Column], result: str, step: Callable[[Column, Column], dict[str, Column]]) -> Column:
    """Go through an array with a running state. ``step`` takes the state and an item
    and returns the next state, with an array of results as ``found``."""

    def within(xs: Column) -> Column:
        def add(done: Column, i: Column) -> Column:
            last = F.element_at(done, -1)
            resumed = packed({name: last[name] for name in state})
            return F.concat(done, F.array(F.aggregate(F.slice(xs, i * SLICE + 1, F.lit(SLICE)), resumed, advance)))

        slices = F.sequence(F.lit(0), F.floor((F.size(xs) - 1) / SLICE).cast("int"))
        found = F.aggregate(slices, F.array(packed(state)), add, lambda done: F.flatten(F.transform(done, lambda part: part["found"])))
        return F.when(F.size(xs) > 0, found).otherwise(F.array().cast(f"array<{result}>"))

    def packed(values: dict[str, Column]) -> Column:
        return F.struct(*[value.alias(name) for name, value in values.items()], F.array().cast(f"array<{result}>").alias("found"))

    def advance(seen: Column, item: Column) -> Column:
        values = step(seen, item)
        more = values.pop("found")
        return F.struct(*[value.alias(name) for name, value in values.items()], F.concat(seen["found"], more).alias("found"))

    # A parameter is computed once, an expression each time that it is used.
    return F.transform(F.array(items), within)[0]


def _spans(text: Column, rank: int) -> Column:
    """Where a kind matches, from the lengths of the matches and of the text
    between them. Offsets count code points from 0; the end is exclusive."""
    kind = KINDS[rank]
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), found.alias("match"))

    def add(seen: Column, piece: Column) -> dict[str, Column]:
        start = seen["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        counts = piece["match"].isNotNull()
        if kind.value_length:
            counts &= F.length(F.regexp_extract(piece["match"], kind.pattern, 2)) >= kind.value_length
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end")).cast(SPAN)
        return {"at": end, "found": F.when(counts, F.array(span)).otherwise(none)}

    none = F.array().cast(f"array<{SPAN}>")
    return F.when(F.size(found) > 0, _running(pieces, {"at": F.lit(0).cast("long")}, SPAN, add)).otherwise(none)


def _completed(spans: Column) -> Column:
    """For each span, in order, whether a complement ended at most REACH before."""

    def among(span: Column, role: str) -> Column:
        return span["rank"].isin([i for i, kind in enumerate(KINDS) if kind.role == role])

    def look(seen: Column, span: Column) -> dict[str, Column]:
        near = {role: seen[role] >= span["start"] - REACH for role in COMPLEMENTS}
        complete = reduce(Column.__or__, (among(span, role) & near[other] for role, others in COMPLEMENTS.items() for other in others))
        ends = {role: F.when(among(span, role), F.greatest(seen[role], span["end"])).otherwise(seen[role]) for role in COMPLEMENTS}
        return {**ends, "found": F.array(complete)}

    return _running(spans, {role: F.lit(FAR) for role in COMPLEMENTS}, "boolean", look)


def _mirrored(spans: Column) -> Column:
    return F.transform(F.reverse(spans), lambda s: F.struct((-s["end"]).alias("start"), s["rank"].alias("rank"), (-s["start"]).alias("end")))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets`` to the documents: an array of (start, rank, end, kind),
    sorted by start and the order of ``KINDS``.

    Reads ``text`` only; null and empty texts have an empty array. An input
    column named ``secrets`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    kept = [c for c in docs.columns if c.lower() not in ("secrets", "_spans")]
    spans = docs.select(*kept, F.sort_array(F.concat(*[_spans(text, rank) for rank in range(len(KINDS))])).alias("_spans"))
    weak = [rank for rank, kind in enumerate(KINDS) if kind.weak]
    marked = F.arrays_zip(
        F.col("_spans").alias("span"), _completed(F.col("_spans")).alias("before"), F.reverse(_completed(_mirrored(F.col("_spans")))).alias("after")
    )
    reported = F.filter(marked, lambda m: ~m["span"]["rank"].isin(weak) | m["before"] | m["after"])
    names = F.array(*[F.lit(kind.name) for kind in KINDS])
    named = F.transform(
        reported,
        lambda m: F.struct(
            m["span"]["start"].alias("start"), m["span"]["rank"].alias("rank"), m["span"]["end"].alias("end"), F.get(names, m["span"]["rank"]).alias("kind")
        ),
    )
    # Most documents have no part at all.
    return spans.select(*kept, F.when(F.size("_spans") > 0, named).otherwise(F.array().cast("array<struct<start:long,rank:int,end:long,kind:string>>")).alias("secrets"))

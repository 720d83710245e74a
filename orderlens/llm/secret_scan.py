"""Passwords, keys and tokens in documents, found by Spark's own functions.

Rules find secrets by how they are written. For those that no rule names, a
window slides over every long run of characters of one class and measures the
Shannon entropy in it: random strings hold more of it than words do. A step of the
window changes two counts, and the entropy follows from them without a new count.
Runs that look like known harmless values are left out.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from math import log2
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A way to write secrets; group 1 of ``pattern`` is the secret itself."""

    kind: str
    pattern: str
    least: int


class CharacterClass(NamedTuple):
    """Runs of ``characters`` with ``bits`` of entropy in a window of ``window``."""

    kind: str
    characters: str
    window: int
    bits: float


RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    # a run too short is no match, and none can start inside it
    Rule("access", "(AKIA[A-Z0-9]{12,})", 16),
    Rule("hex", "([0-9a-f]{32,})", 32),
)
CLASSES = (
    CharacterClass("random_hex", "0-9A-Fa-f", 20, 3.0),
    CharacterClass("random_base64", "A-Za-z0-9+/_-", 24, 4.1),
)
#: Runs that hold a match of one of these are harmless.
ALLOWED = (
    r"^[0-9]+$",
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^[A-Za-z]*([-_/+][A-Za-z]*)+$",
    r"(?i)example|placeholder|abcdefgh|01234567",
)

#: Values that :func:`_running_sums` adds up at a time.
_CHUNK = 256
_ASCII = 128


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), use)[0]


def _running_sums(values: Column) -> Column:
    """The sum of ``values`` up to each of them, in chunks: appending copies an array."""

    def sums(of: Column) -> Column:
        none = F.array().cast("array<long>")
        return F.aggregate(of, none, lambda a, x: F.array_append(a, F.coalesce(F.try_element_at(a, F.lit(-1)), F.lit(0)) + x))

    def joined(chunks: Column) -> Column:
        before = lambda all_sums, i: F.when(i > 0, F.element_at(all_sums[F.greatest(i - 1, F.lit(0))], -1)).otherwise(0)
        starts = sums(F.transform(chunks, lambda c, i: before(chunks, i)))
        return F.flatten(F.zip_with(chunks, starts, lambda c, start: F.transform(c, lambda x: x + start)))

    chunks = F.transform(
        F.sequence(F.lit(0), F.size(values) - 1, F.lit(_CHUNK)), lambda i: sums(F.slice(values, i + 1, _CHUNK))
    )
    return _bound(chunks, joined)


def places_of(text: Column, pattern: str) -> Column:
    """(start, value) of all matches, leftmost first and without overlaps."""
    kind = "array<struct<start: long, value: string>>"

    def located(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        ends = _running_sums(F.zip_with(gaps, found, lambda gap, value: (F.length(gap) + F.length(value)).cast("long")))
        return F.zip_with(ends, found, lambda end, v: F.struct((end - F.length(v)).alias("start"), v.alias("value")))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return _bound(found, lambda v: F.when(F.size(v) > 0, located(v)).otherwise(F.array()).cast(kind))


def random_part(run: Column, window: int, bits: float) -> Column:
    """(first, last) of the part of an ASCII string that windows of high entropy
    cover; nulls where there is none.

    The entropy of a window is log2(window) less the sum of n * log2(n) over the
    counts n of its characters, divided by ``window``. The sum is kept up to date.
    """
    weight = [0.0] + [n * log2(n) for n in range(1, window + 2)]
    gain = F.array(*(F.lit(b - a) for a, b in zip(weight, weight[1:])))  # of one more beside n
    most = window * (log2(window) - bits) + 1e-9

    def step(codes: Column) -> Callable[[Column, Column], Column]:
        def merge(state: Column, i: Column) -> Column:
            comes, goes = codes[i], F.when(i >= window, F.get(codes, i - window))
            counts, total = state["counts"], state["total"]
            more = gain[counts[comes]]
            less = F.when(goes.isNull(), 0.0).otherwise(gain[F.get(counts, goes) - 1])
            total = total + F.when(comes.eqNullSafe(goes), 0.0).otherwise(more - less)
            high = (i >= window - 1) & (total <= most)
            change = lambda n, code: n + (code == comes).cast("int") - F.coalesce(code == goes, F.lit(False)).cast("int")
            return F.struct(
                F.transform(counts, change).alias("counts"), total.alias("total"),
                F.coalesce(state["first"], F.when(high, i - window + 1)).alias("first"),
                F.when(high, i + 1).otherwise(state["last"]).alias("last"),
            )

        return merge

    start = F.struct(
        F.array_repeat(F.lit(0), _ASCII).alias("counts"), F.lit(0.0).alias("total"),
        F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"),
    )
    codes = F.transform(F.split(run, ""), F.ascii)
    part = _bound(codes, lambda c: F.aggregate(F.sequence(F.lit(0), F.size(c) - 1), start, step(c)))
    return _bound(part, lambda p: F.struct(p["first"].alias("first"), p["last"].alias("last")))


def _span(start: Column, end: Column, rank: int, kind: str) -> Column:
    return F.struct(
        start.cast("long").alias("start"), F.lit(rank).alias("rank"), end.cast("long").alias("end"),
        F.lit(kind).alias("kind"),
    )


def _ruled(text: Column, rule: Rule, rank: int) -> Column:
    """The spans that a rule finds in ``text``."""
    found = F.filter(
        places_of(text, rule.pattern), lambda m: F.length(F.regexp_extract(m["value"], rule.pattern, 1)) >= rule.least
    )
    return F.transform(found, lambda m: _span(m["start"], m["start"] + F.length(m["value"]), rank, rule.kind))


def _random(text: Column, group: CharacterClass, rank: int, allowed: Sequence[str]) -> Column:
    """The spans of high entropy in runs of one class of characters."""

    def harmless(value: Column) -> Column:
        return reduce(or_, (value.rlike(pattern) for pattern in allowed), F.lit(False))

    runs = F.filter(places_of(text, f"[{group.characters}]{{{group.window},}}"), lambda m: ~harmless(m["value"]))
    parts = F.transform(
        runs, lambda m: F.struct(m["start"], random_part(m["value"], group.window, group.bits).alias("part"))
    )
    return F.transform(
        F.filter(parts, lambda m: m["part"]["first"].isNotNull()),
        lambda m: _span(m["start"] + m["part"]["first"], m["start"] + m["part"]["last"], rank, group.kind),
    )


def scan_secrets(
    documents: DataFrame,
    text: str = "text",
    rules: Sequence[Rule] = RULES,
    classes: Sequence[CharacterClass] = CLASSES,
    allowed: Sequence[str] = ALLOWED,
) -> DataFrame:
    """The documents with ``secrets``: (start, rank, end, kind) of every span, sorted.

    Places count characters of the whole text from 0, and ``end`` is the first one
    behind. ``rank`` is the place of the kind among the rules and then the classes.
    The allow list silences the classes only. A span can be found by more than one
    kind. A null or empty text has none; repeated rows stay; an input column named
    ``secrets`` gives way.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = [_ruled(whole, rule, rank) for rank, rule in enumerate(rules)]
    found += [_random(whole, group, rank, allowed) for rank, group in enumerate(classes, len(rules))]
    return documents.withColumn("secrets", F.array_sort(F.concat(*found)))

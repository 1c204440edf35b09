"""Credentials in text: known shapes, and strings too random to be words.

Everything is a column expression, so a scan is one pass over the table
without a shuffle. Offsets count code points from 0; the end is exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known shapes. Greedy character runs: the shortest accepted lengths are 8
# characters for an assigned value, 16 for an access key id and 32 for hex.
ASSIGNED = (
    r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
LONG_HEX = r"[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "entropy")

# Strings worth measuring, by character class: a pattern of the candidate and
# the entropy (bits per character) that a window must reach.
#
# Few different characters leave 20 random ones below 3.8 bits, often. An unbroken
# run of digits and letters of one case therefore has a limit of its own; of random
# runs of 20 characters, 0.2 % (36 characters to draw from) and 0.8 % (32) stay below
# 3.3 bits. Names joined by hyphens or underscores reach that too, but seldom hold
# such a run.
WINDOW = 20
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
ONE_CASE = (
    r"(?<![A-Za-z0-9])(?:(?=[a-z]*[0-9])(?=[0-9]*[a-z])[a-z0-9]{20,}|(?=[A-Z]*[0-9])(?=[0-9]*[A-Z])[A-Z0-9]{20,})(?![A-Za-z0-9])"
)
CLASSES = (
    ("hex digits", r"^[0-9a-fA-F-]+$", 3.0),
    ("digits and letters of one case", ONE_CASE, 3.3),
    ("letters and digits", r"^[A-Za-z0-9_-]+$", 3.8),
    ("base64", r"^[A-Za-z0-9+/_=-]+$", 3.9),
)
# Long strings that are no secrets: numbers, plain words and paths of words,
# UUIDs, and placeholders.
ALLOWED = (
    r"^[0-9_=+/-]+$",
    r"^[A-Za-z]?[a-z_/=+-]+$",
    r"^[A-Z_/=+-]+$",
    r"^[A-Za-z][A-Za-z_/=+-]*$",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i)example|placeholder|0123456789|abcdefgh",
)

_BLOCK = 64
_SUMS = 256
_SPANS = "array<struct<kind:string,start:int,end:int>>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` evaluated once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running_sums(numbers: Column) -> Column:
    """The sum of each number of an array (not an empty one) and all before it. Sums are taken in blocks first,
    since every step of a sum copies what it has gathered."""
    def within(part: Column) -> Column:
        return F.aggregate(part, F.array().cast("array<int>"), lambda sums, n: F.array_append(
            sums, n + F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0))))

    def joined(parts: Column) -> Column:
        return _bound(within(F.transform(parts, lambda p: F.element_at(p, -1))), lambda totals: F.flatten(F.transform(
            parts, lambda p, i: F.transform(p, lambda n: n + F.when(i > 0, F.get(totals, i - 1)).otherwise(0)))))

    def cut(whole: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor((F.size(whole) - 1) / _SUMS).cast("int"))
        return F.transform(blocks, lambda b: within(F.slice(whole, b * _SUMS + 1, F.lit(_SUMS))))

    return _bound(_bound(numbers, cut), joined)


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """Offsets of the successive matches of ``pattern`` in ``text``, and their text. They
    follow from the lengths of the matches and of what lies between them."""
    def placed(found: Column) -> Column:
        sizes = F.zip_with(found, F.split(text, pattern), lambda m, gap: F.coalesce(F.length(m), F.lit(0)) + F.length(gap))
        spans = F.zip_with(found, running_sums(sizes), lambda m, end: F.struct(
            F.lit(kind).alias("kind"), (end - F.length(m)).alias("start"), end.alias("end"), m.alias("found")))
        return F.when(F.size(found) > 0, F.filter(spans, lambda s: s["found"].isNotNull())).otherwise(F.array())

    return _bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def _occurrences(char: Column, within: Column) -> Column:
    return F.length(within) - F.length(F.replace(within, char, F.lit("")))


def peak_entropy(candidate: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy of any ``window`` characters of ``candidate``, null if it is
    shorter.

    The candidate is cut in blocks, each with the start of the next, so that time grows
    with its length only. A block's first window is counted in full. Each step then changes
    only the counts of the character that leaves and of the one that enters.
    """
    weights = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 1)])

    def weight(n: Column) -> Column:
        return F.get(weights, n)

    def least_total(block: Column) -> Column:
        first = F.substring(block, 1, window)
        start = F.aggregate(F.array_distinct(F.split(first, "")), F.lit(0.0), lambda s, c: s + F.when(
            F.length(c) > 0, weight(_occurrences(c, first))).otherwise(F.lit(0.0)))

        def slide(state: Column, i: Column) -> Column:
            kept = F.substring(block, i + 1, F.lit(window - 1))
            leaves = _occurrences(F.substring(block, i, F.lit(1)), kept)
            enters = _occurrences(F.substring(block, i + window, F.lit(1)), kept)
            change = weight(leaves) - weight(leaves + 1) + weight(enters + 1) - weight(enters)
            return _bound(state["total"] + change, lambda t: F.struct(t.alias("total"), F.least(state["least"], t).alias("least")))

        steps = F.when(F.length(block) > window, F.sequence(F.lit(1), F.length(block) - window)).otherwise(F.array().cast("array<int>"))
        begin = _bound(start, lambda s: F.struct(s.alias("total"), s.alias("least")))
        return F.when(F.length(block) >= window, F.aggregate(steps, begin, slide, lambda state: state["least"]))

    cut = F.lit(f"(?s)(.{{1,{_BLOCK}}})(?=(.{{0,{window - 1}}}))")
    blocks = F.zip_with(F.regexp_extract_all(candidate, cut, F.lit(1)), F.regexp_extract_all(candidate, cut, F.lit(2)),
                        lambda own, ahead: F.concat(own, ahead))
    return math.log2(window) - F.array_min(F.transform(blocks, least_total)) / window


def _random(candidate: Column, allowed: Sequence[str]) -> Column:
    limit = F.lit(None).cast("double")
    for _, pattern, bits in reversed(CLASSES):
        limit = F.when(candidate.rlike(pattern), F.lit(bits)).otherwise(limit)
    known = F.lit(False)
    for pattern in allowed:
        known = known | candidate.rlike(pattern)
    return F.when(known, F.lit(False)).otherwise(peak_entropy(candidate) >= limit)


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets",
                 allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Add ``into``: the secrets of each text as kind, start and end, in order.

    ``assign``, ``access`` and ``hex`` are known shapes and always reported.
    ``entropy`` adds strings in which some window is as random as a key, unless
    an ``allowed`` pattern explains them or a known shape overlaps them. A null
    text counts as empty and has no secrets. Long texts and long strings are read whole, in
    time that grows with their length. Other columns stay as they are; one
    already named ``into`` is replaced.
    """
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != into]).alias("row"),
                      F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("t"))
    t = F.col("t")

    found = row.select(
        "row",
        F.filter(_spans(t, "assign", ASSIGNED),
                 lambda s: F.length(F.regexp_extract(s["found"], ASSIGNED, 2)) >= 8).alias("assign"),
        _spans(t, "access", ACCESS_KEY).alias("access"),
        _spans(t, "hex", LONG_HEX).alias("hex"),
        _spans(t, "entropy", CANDIDATE).alias("entropy"),
    ).withColumn("known", F.concat("assign", "access", "hex"))
    # Keys and hex strings never reach beyond the candidate that holds them.
    added = F.filter("entropy", lambda e: ~e["found"].rlike(f"{ACCESS_KEY}|{LONG_HEX}") & _random(e["found"], allowed)
                     & ~F.exists("assign", lambda k: (k["start"] < e["end"]) & (e["start"] < k["end"])))
    order = F.array(*[F.lit(k) for k in KINDS])
    ranked = F.array_sort(F.transform(F.concat("known", added), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"),
        s["kind"].alias("kind"))))
    spans = F.transform(ranked, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("row.*", spans.cast(_SPANS).alias(into))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every span (ordered by start) replaced by ``mark``.
    Overlapping spans share one mark; a null text stays null."""
    state = F.aggregate(
        spans, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda a, s: F.struct(
            F.when(s["start"] >= a["at"], F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit(mark)))
            .otherwise(a["out"]).alias("out"),
            F.greatest(a["at"], s["end"]).alias("at")),
    )
    return F.when(F.size(spans) == 0, text).otherwise(
        F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of secrets of each known shape, a digest of
    their places, and the places of all secrets."""
    found = find_secrets(docs.select("doc_id", "text"))
    spans = F.col("secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    base = F.filter(spans, lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans"),
    )

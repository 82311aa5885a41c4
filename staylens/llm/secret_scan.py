"""Secrets in text: known formats, and strings too random to be words.

Known formats are found by pattern. Other long strings are candidates: a window
slides over each, the counts of its characters are updated as one enters and one
leaves, and the string is reported when the window's Shannon entropy passes the
limit for its character class. An allow-list keeps out strings that look random
but are not secret.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.expressions import let, totals_before
from staylens.sources.tables import read_table

#: A keyword, a colon or equals sign, and a value of MIN_VALUE characters or more.
ASSIGNMENT = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGNMENT_START = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
MIN_VALUE = 6
#: Access key ids of 20 characters or more, and hexadecimal strings of 24 or more.
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_STRING = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "entropy")

#: Strings that may be secrets without a known format.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Character classes in the order they are tried, each with its entropy limit in bits per character.
CLASS_LIMITS = ((r"^[0-9A-Fa-f]+$", 3.0), (r"^[A-Za-z0-9+/_=-]+$", 3.8))
#: Random-looking strings that are no secrets: words, numbers, UUIDs, dashed or slashed names.
ALLOWED = (
    r"^[A-Za-z]+$",
    r"^[0-9]+$",
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^[/_=+-]*([A-Za-z]+|[0-9]+)([/_=+-]+([A-Za-z]+|[0-9]+))*[/_=+-]*$",
)
#: Parts between separators that say that they are no secret.
SAMPLE_PART = r"[A-Za-z0-9]*(?i:example|sample|placeholder|x{6})[A-Za-z0-9]*"

_FIRST_CODE, _LAST_CODE = ord("+"), ord("z")
_SPANS = "array<struct<at:int,kind:int,end:int>>"


def _matches(text: Column, pattern: str, kind: str, wanted, quick: str | None = None) -> Column:
    """Spans of the pattern's leftmost, non-overlapping matches for which ``wanted`` holds.

    Splitting at the matches gives the text between them, so lengths give positions.
    """

    def spans(found: Column) -> Column:
        def place(gaps: Column) -> Column:
            steps = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, match: gap + F.length(match))
            return _placed(gaps, found, totals_before(steps), kind, wanted)

        return let(F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap)), place)

    matched = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.rlike(quick or pattern), let(matched, spans)).otherwise(F.array().cast(_SPANS))


def _placed(gaps: Column, found: Column, before: Column, kind: str, wanted) -> Column:
    def span(offset: Column, i: Column) -> Column:
        at = offset + F.get(gaps, i)
        made = F.struct(
            at.cast("int").alias("at"),
            F.lit(KINDS.index(kind)).alias("kind"),
            (at + F.length(F.get(found, i))).cast("int").alias("end"),
        )
        return F.when(wanted(F.get(found, i)), made)

    return F.array_compact(F.transform(before, span))


def peak_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any window over the string.

    The string has characters from '+' to 'z' only. Shorter strings give 0.
    """
    weigh = F.lit([0.0] + [n * math.log2(n) for n in range(1, window + 1)])
    codes = F.transform(F.split(string, ""), lambda c: F.ascii(c) - _FIRST_CODE)
    nothing = F.struct(
        F.array_repeat(F.lit(0), _LAST_CODE - _FIRST_CODE + 1).alias("counts"),
        F.lit(0.0).alias("weight"),
        F.lit(float(window * window)).alias("least"),
        F.lit(0).alias("seen"),
    )

    def slide(chars: Column) -> Column:
        def step(state: Column, new: Column) -> Column:
            old = F.when(state.seen >= window, F.get(chars, state.seen - window)).otherwise(F.lit(-1))

            def moved(leaving: Column) -> Column:
                gone = F.coalesce(F.get(state.counts, leaving), F.lit(0))
                here = F.get(state.counts, new) - F.when(leaving == new, F.lit(1)).otherwise(F.lit(0))
                weight = (
                    state.weight
                    - F.when(leaving >= 0, F.get(weigh, gone) - F.get(weigh, gone - 1)).otherwise(F.lit(0.0))
                    + F.get(weigh, here + 1)
                    - F.get(weigh, here)
                )
                counts = F.transform(
                    state.counts,
                    lambda n, k: n + F.when(k == new, 1).otherwise(0) - F.when(k == leaving, 1).otherwise(0),
                )
                full = state.seen + 1 >= window
                return let(
                    weight,
                    lambda w: F.struct(
                        counts.alias("counts"),
                        w.alias("weight"),
                        F.when(full, F.least(state.least, w)).otherwise(state.least).alias("least"),
                        (state.seen + 1).alias("seen"),
                    ),
                )

            return let(old, moved)

        return F.aggregate(chars, nothing, step, lambda s: s.least)

    bits = F.lit(math.log2(window)) - let(codes, slide) / window
    return F.when(F.length(string) >= window, bits).otherwise(F.lit(0.0))


def looks_random(string: Column) -> Column:
    """True for a string whose entropy passes its class's limit and that no allow-list entry covers."""
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | string.rlike(pattern)
    limit = F.lit(math.inf)
    for pattern, bits in reversed(CLASS_LIMITS):
        limit = F.when(string.rlike(pattern), F.lit(bits)).otherwise(limit)
    return F.when(allowed, F.lit(False)).otherwise(peak_entropy(string) >= limit)


def _remaining(candidate: Column, string: Column, known: Column) -> Column:
    """The random-looking spans of a candidate once known secrets and sample names are cut out."""
    samples = _matches(string, SAMPLE_PART, "entropy", lambda m: F.lit(True), quick="(?i)example|sample|placeholder|x{6}")
    moved = F.transform(samples, lambda s: F.struct((s["at"] + candidate["at"]).alias("at"), s.kind.alias("kind"), (s.end + candidate["at"]).alias("end")))
    inside = F.filter(known, lambda s: (s["at"] < candidate.end) & (candidate["at"] < s.end))

    def pieces(cuts: Column) -> Column:
        ends = F.concat(F.transform(cuts, lambda s: s["at"]), F.array(candidate.end))
        reached = F.concat(F.array(candidate["at"]), F.transform(cuts, lambda s: s.end))
        return F.transform(
            ends,
            lambda end, i: F.struct(
                F.array_max(F.slice(reached, 1, i + 1)).alias("at"), F.lit(KINDS.index("entropy")).alias("kind"), end.alias("end")
            ),
        )

    text_of = lambda s: F.substring(string, s["at"] - candidate["at"] + 1, s.end - s["at"])
    long_enough = F.filter(let(F.array_sort(F.concat(inside, moved)), pieces), lambda s: s.end - s["at"] >= WINDOW)
    return F.filter(long_enough, lambda s: looks_random(text_of(s)))


def secret_spans(text: Column) -> Column:
    """All spans of secrets in ``text``: structs of start, kind number and end, sorted by start.

    Positions count characters and ``end`` is exclusive; the kind number is its
    place in KINDS. NULL and empty texts have no spans. Of a long string that holds a
    secret of a known format or a sample's name, only what remains is tested for
    randomness, so a secret joined to another is found. Very long texts are searched whole.
    """
    value = lambda m: F.length(F.regexp_extract(m, ASSIGNMENT, 1)) >= MIN_VALUE
    always = lambda m: F.lit(True)
    text = F.coalesce(text, F.lit(""))
    known = F.array_sort(
        F.concat(
            _matches(text, ASSIGNMENT, "assign", value, quick=ASSIGNMENT_START),
            _matches(text, ACCESS_KEY, "access", always),
            _matches(text, HEX_STRING, "hex", always),
        )
    )

    def with_random(base: Column) -> Column:
        candidates = _matches(text, CANDIDATE, "entropy", always)
        strings = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
        random = F.flatten(F.zip_with(candidates, strings, lambda c, string: _remaining(c, string, base)))
        return F.when(text.rlike(CANDIDATE), F.array_sort(F.concat(base, random))).otherwise(base)

    return let(known, with_random)


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.lit(list(KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s["at"], s.end)), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its secrets: counts by known format, their digest, and all spans."""
    found = read_table(spark, data_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == KINDS.index(kind))).cast("long")
    known = F.filter("found", lambda s: s.kind != KINDS.index("entropy"))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(written(known), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )

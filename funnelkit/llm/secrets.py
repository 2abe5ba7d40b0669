"""Secret scan in Spark SQL: fixed patterns, and a battery of randomness tests for everything else.

A long run of key characters is a candidate if it mixes character classes the way an encoding does. Three tests ask
whether ordinary text - identifiers, paths, slugs - could look as random as it does: chi-squared for an even use of the
encoding's alphabet, the number of runs of capitals, small letters and digits, and the correlation of neighbours. Among
a text's candidates, those that no ordinary text explains are reported under false-discovery control, where longer
strings, on which the tests have more power, get more of the error budget.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which ties are listed: pattern, and what a match must fulfil.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
#: "=" only pads an encoded string at its end, so in NAME=value the value is a candidate by itself.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}=*"
KINDS = ["assign", "access", "hex", "random"]

#: Encodings by what all their strings match, the alphabet, and how often neighbours in ordinary text that fits the
#: encoding differ in class (capital, small letter, digit); the first that fits is inferred.
ENCODINGS: list[tuple[str, str, float]] = [
    (r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$", "0123456789abcdef", 0.15),
    (r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", "0123456789ABCDEF", 0.15),
    (r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.1),
    (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])([A-Za-z0-9+/]+|[A-Za-z0-9_-]+)=*$",
     "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", 0.3),
]
#: Share of ordinary strings that may be among those reported.
FALSE_DISCOVERIES = 0.01

#: In ordinary text, two characters of a string are equal this many times as often as in random draws from the alphabet.
EVENNESS, EVENNESS_SPREAD = 2.5, 0.75
#: Correlation of neighbours' places in the alphabet in ordinary text. It tells least, so it weighs least.
SERIAL, SERIAL_SPREAD, SERIAL_WEIGHT = 0.1, 0.2, 0.3

_SPANS = "array<struct<start: int, kind: int, end: int, body: string>>"

#: Running totals are taken over blocks of this many values, and then over the blocks.
BLOCK = 500


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` needs it for every element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array of int under an associative function for which 0 changes nothing."""
    none = F.expr("cast(array() AS array<int>)")
    last = lambda xs: F.coalesce(F.try_element_at(xs, F.lit(-1)), F.lit(0))
    totals = lambda xs: F.aggregate(xs, none, lambda acc, x: F.concat(acc, F.array(combine(last(acc), x))))

    def over_blocks(xs: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor(F.size(xs) / BLOCK).cast("int"))
        inner = F.transform(starts, lambda b: totals(F.slice(xs, b * BLOCK + 1, F.lit(BLOCK))))
        return bind(inner, lambda blocks: bind(totals(F.transform(blocks, last)), lambda sums: F.flatten(F.transform(
            blocks, lambda block, i: bind(F.coalesce(F.get(sums, i - 1), F.lit(0)), lambda base: F.transform(block, lambda x: combine(base, x)))))))

    return bind(values, over_blocks)


def spans(text: Column, kind: str, pattern: str, group: int = 0) -> Column:
    """All leftmost non-overlapping matches, with places in code points; ``body`` is the given group."""
    # The pieces between matches and the matches themselves make up the text, so their lengths give the places.
    parts = F.arrays_zip(F.split(text, F.lit(pattern), -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("body"))

    def placed(hits: Column) -> Column:
        ends = running(F.transform(hits, lambda p: F.length(p["gap"]) + F.length(p["hit"])), lambda a, b: a + b)
        return F.zip_with(hits, ends, lambda p, end: F.struct(
            (end - F.length(p["hit"])).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), p["body"].alias("body")))

    found = bind(F.filter(parts, lambda p: p["hit"].isNotNull()), placed)
    return F.when(text.rlike(pattern), found).otherwise(F.expr(f"cast(array() AS {_SPANS})"))


def upper_tail(z: Column) -> Column:
    """Probability that a standard normal variable exceeds ``z`` (logistic approximation, error below 0.0002)."""
    return bind(z, lambda x: 1 / (1 + F.exp(F.least(F.lit(700.0), 0.07056 * x * x * x + 1.5976 * x))))


def ordinariness(body: Column, letters: str, changes: float) -> Column:
    """Probability that ordinary text looks at least as random as ``body``, all of whose characters are in ``letters``."""
    n, size = F.length(body).cast("double"), len(letters)
    counts = F.array(*[n - F.length(F.replace(body, F.lit(c), F.lit(""))) for c in letters])
    total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda a, x: a + x)
    equal = total(F.transform(counts, lambda c: c * (c - 1))) * size / (n * (n - 1))
    even = F.greatest(F.lit(-3.0), F.least(F.lit(3.0), (EVENNESS - equal) / EVENNESS_SPREAD))

    changed = F.size(F.regexp_extract_all(body, F.lit("[a-z]+|[A-Z]+|[0-9]+"), F.lit(0))) - 1
    runs = (changed - changes * (n - 1)) / F.sqrt((n - 1) * changes * (1 - changes))

    places = F.transform(F.filter(F.split(body, ""), lambda c: c != ""), lambda c: F.position(c, F.lit(letters)).cast("double"))
    centred = lambda xs: bind(total(xs) / n, lambda mean: F.transform(xs, lambda x: x - mean))
    correlation = bind(bind(places, centred), lambda xs: total(F.zip_with(
        F.slice(xs, F.lit(1), F.size(xs) - 1), F.slice(xs, F.lit(2), F.size(xs) - 1), lambda a, b: a * b))
        / F.greatest(total(F.transform(xs, lambda x: x * x)), F.lit(1e-9)))
    serial = (SERIAL - correlation) / SERIAL_SPREAD
    return upper_tail((even + runs + SERIAL_WEIGHT * serial) / (2 + SERIAL_WEIGHT**2) ** 0.5)


def tested(span: Column) -> Column:
    """A candidate with its length and its probability under ordinary text; null if it fits no encoding."""
    plain = F.regexp_replace(span["body"], "[-_/+=]+", "")  # separators and padding say nothing
    p = F.lit(None).cast("double")
    for pattern, letters, changes in reversed(ENCODINGS):
        p = F.when(span["body"].rlike(pattern), bind(plain, lambda body: ordinariness(body, letters, changes))).otherwise(p)
    return F.struct(span.alias("span"), F.length(span["body"]).cast("double").alias("length"), p.alias("p"))


def discoveries(candidates: Column) -> Column:
    """The spans that stay under weighted Benjamini-Hochberg; a string's weight is its length over the mean length."""
    def chosen(cs: Column) -> Column:
        mean = F.try_divide(F.aggregate(cs, F.lit(0.0), lambda a, c: a + c["length"]), F.size(cs))
        weighted = bind(mean, lambda m: F.transform(cs, lambda c: F.struct(c["span"].alias("span"), (c["p"] * m / c["length"]).alias("p"))))
        return F.when(F.size(cs) > 0, bind(weighted, below)).otherwise(F.expr(f"cast(array() AS {_SPANS})"))

    def below(cs: Column) -> Column:
        step = F.lit(FALSE_DISCOVERIES) / F.size(cs)
        ordered = F.array_sort(F.transform(cs, lambda c: c["p"]))
        limit = bind(step, lambda s: F.array_max(F.transform(ordered, lambda p, i: F.when(p <= (i + 1) * s, p).otherwise(-1.0))))
        return bind(limit, lambda most: F.transform(F.filter(cs, lambda c: c["p"] <= most), lambda c: c["span"]))

    return bind(candidates, chosen)


def uncovered(base: Column, random: Column) -> Column:
    """All spans by place, without those of ``random`` that lie within one of ``base``."""
    def kept(both: Column) -> Column:
        is_base = lambda s: s["kind"] != KINDS.index("random")
        reach = running(F.transform(both, lambda s: F.when(is_base(s), s["end"]).otherwise(0)), lambda a, b: F.greatest(a, b))
        pairs = F.zip_with(both, reach, lambda s, r: F.when(is_base(s) | (r < s["end"]), s))
        return F.filter(pairs, lambda s: s.isNotNull())

    return bind(F.array_sort(F.concat(base, random)), kept)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every document, as places in code points (end exclusive).

    Returns doc_id; n_assign, n_access and n_hex, the matches of the fixed patterns; base_sha256, the digest of their
    places written kind:start:end; and spans, all places, those of the randomness tests included where no fixed match
    holds them. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", F.filter(spans(text, "assign", ASSIGN, 1), lambda s: F.length(s["body"]) >= 6).alias("assign"),
                        F.filter(spans(text, "access", ACCESS), lambda s: F.length(s["body"]) >= 20).alias("access"),
                        spans(text, "hex", HEX).alias("hex"), spans(text, "random", CANDIDATE).alias("candidates"))
    fitting = F.filter(F.transform("candidates", tested), lambda c: c["p"].isNotNull())
    found = found.select("doc_id", "assign", "access", "hex", F.array_sort(F.concat("assign", "access", "hex")).alias("base"),
                         discoveries(fitting).alias("random"))
    names = F.array(*[F.lit(k) for k in KINDS])
    listed = lambda xs: F.array_join(F.transform(xs, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda name: F.size(name).cast("long").alias(f"n_{name}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(uncovered(F.col("base"), F.col("random"))).alias("spans"))

"""Secrets in text: known formats, and strings that look random.

Known formats are found by pattern. For everything else, two character Markov
models are trained on labelled samples: one on the values that the patterns found
(random strings), one on the ordinary words and identifiers around them. A long
string of key characters is reported if the first model explains it much better
than the second one (log-likelihood ratio).

Everything here is built from DataFrame functions. Spans are positions in
characters (code points), end exclusive.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import let

#: Pattern of each known format, in order of precedence.
FORMATS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{32,}",
}
#: An assigned value shorter than this is no secret.
MIN_VALUE = 8
RANDOM = "random"
KEY_STRING = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Codes of the alphabet's first and last character.
FIRST, LAST = 43, 122
WIDTH = LAST - FIRST + 1


@dataclass(frozen=True)
class Settings:
    #: Documents (about) that the models are trained on.
    sample_documents: int = 5000
    #: Shortest string that the models judge.
    min_length: int = 20
    #: Least log-likelihood ratio per pair of neighbouring characters.
    min_ratio: float = 1.0


def _matches(text: Column, pattern: str, kind: str, keep: Column | None = None) -> Column:
    """Spans of all non-overlapping matches, from the left. The text between the
    matches gives their positions."""
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    order = [*FORMATS, RANDOM].index(kind)
    none = F.array().cast("array<struct<start:int,order:int,end:int,value:string>>")

    def spans(gaps: Column) -> Column:
        def step(done: Column, match: Column) -> Column:
            start = done["at"] + F.length(F.get(gaps, F.size(done["spans"])))
            end = start + F.length(match)
            span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), match.alias("value"))
            return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

        return F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)["spans"]

    return F.when(text.rlike(pattern), let(between, spans)).otherwise(none)


def known_secrets(text: Column) -> Column:
    """Array of spans in known formats, in order of start."""
    assigned = F.filter(
        _matches(text, FORMATS["assign"], "assign"),
        lambda s: F.length(F.regexp_extract(s["value"], FORMATS["assign"], 1)) >= MIN_VALUE,
    )
    others = [_matches(text, FORMATS[kind], kind) for kind in ("access", "hex")]
    return F.sort_array(F.concat(assigned, *others))


def _pairs(strings: Column) -> Column:
    """Neighbouring characters of each string."""
    letters = F.split(strings, "")
    return let(letters, lambda c: F.transform(F.sequence(F.lit(0), F.size(c) - 2), lambda i: F.concat(F.get(c, i), F.get(c, i + 1))))


def train(docs: DataFrame, settings: Settings = Settings(), text: str = "text") -> list[float]:
    """Log-likelihood ratios of a character after another, random against ordinary,
    row by row for the first one's code, from FIRST to LAST.

    The labels come from the known formats. With no secret in the sample, random
    strings have all characters alike; with no text, every ratio is 0.
    """
    one_in = max(1, docs.count() // settings.sample_documents)
    sample = docs.where(F.pmod(F.xxhash64(text), F.lit(one_in)) == 0).select(F.col(text).alias("text")).where("text is not null")
    secrets = sample.select(F.explode(known_secrets(F.col("text")))).select(
        F.lit(True).alias("random"),
        F.coalesce(
            F.when(F.col("col.order") == 0, F.regexp_extract("col.value", FORMATS["assign"], 1)), F.col("col.value")
        ).alias("string"),
    )
    plain = F.regexp_replace("text", "|".join(FORMATS.values()), " ")
    ordinary = sample.select(
        F.lit(False).alias("random"),
        F.explode(F.regexp_extract_all(plain, F.lit(r"[A-Za-z0-9+/_=-]{4,}"), F.lit(0))).alias("string"),
    )
    counts = (
        secrets.union(ordinary)
        .where(F.length("string") > 1)
        .select("random", F.explode(_pairs(F.col("string"))).alias("pair"))
        .groupBy("random", "pair")
        .count()
        .collect()  # at most 2 x 67 x 67 rows
    )
    known = {(r["random"], r["pair"]): r["count"] for r in counts}
    ratios = [0.0] * (WIDTH * WIDTH)
    for a in ALPHABET:
        totals = {label: sum(known.get((label, a + b), 0) for b in ALPHABET) for label in (True, False)}
        for b in ALPHABET:
            likely = {x: (known.get((x, a + b), 0) + 0.5) / (totals[x] + 0.5 * len(ALPHABET)) for x in (True, False)}
            ratios[(ord(a) - FIRST) * WIDTH + ord(b) - FIRST] = round(math.log(likely[True] / likely[False]), 4)
    return ratios


def random_strings(text: Column, ratios: Column, settings: Settings = Settings()) -> Column:
    """Array of spans whose characters follow each other as in random strings."""

    def score(string: Column) -> Column:
        codes = F.transform(F.split(string, ""), lambda c: F.ascii(c) - FIRST)

        def total(c: Column) -> Column:
            steps = F.transform(F.sequence(F.lit(0), F.size(c) - 2), lambda i: F.get(ratios, F.get(c, i) * WIDTH + F.get(c, i + 1)))
            return F.aggregate(steps, F.lit(0.0), lambda a, b: a + b)

        return let(codes, total)

    spans = _matches(text, KEY_STRING % settings.min_length, RANDOM)
    return F.filter(spans, lambda s: score(s["value"]) >= (s["end"] - s["start"] - 1) * settings.min_ratio)


def find_secrets(docs: DataFrame, settings: Settings = Settings(), text: str = "text") -> DataFrame:
    """Add ``known`` and ``spans`` (the known secrets and the random strings that
    touch none of them), arrays of (start, order, end, value) by start.

    A null text counts as empty. Existing columns with these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    ratios = F.expr("array(" + ",".join(f"{r}D" for r in train(docs, settings, text)) + ")")
    added = docs.withColumn("known", known_secrets(whole)).withColumn("_random", random_strings(whole, ratios, settings))
    apart = F.filter(
        "_random", lambda r: ~F.exists("known", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"]))
    )
    return added.withColumn("spans", F.sort_array(F.concat("known", apart))).drop("_random")


def number_of(spans: Column, kind: str) -> Column:
    """How many of the spans are of one kind."""
    order = [*FORMATS, RANDOM].index(kind)
    return F.size(F.filter(spans, lambda s: s["order"] == order)).cast("long")


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*map(F.lit, [*FORMATS, RANDOM]))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["order"]), s["start"], s["end"])), ","
    )

"""Personal data in text: e-mail and IP addresses, payment cards, phone numbers.

Strict formats are always reported. Beside them, loose patterns with high recall
propose further spans, which may overlap: disguised e-mail addresses, IPv6
addresses, cards with other separators, phone numbers without a country code.
Boosted trees judge each proposal by its format and the word before it, and a
threshold per kind, set on held-out examples, decides.

The trees are trained on examples written by the rules in ``_example``: personal
data in many formats, and the dates, versions, prices and item numbers that look
like it. All of these are made up.

Spans are positions in characters (code points), end exclusive.
"""

from __future__ import annotations

import functools
import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from . import boosting

KINDS = ("email", "ip", "card", "phone")

# A match can only begin where a run of its first characters begins, or where the
# match before it ended (\G); starting there alone keeps long runs cheap.
STRICT = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
    ),
    "ip": regex.compile(r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": regex.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
LOOSE = {
    "email": regex.compile(
        r"(?i)(?<![\w.+-])[\w.+-]{1,64}\x20?(?:@|\(at\)|\[at\])\x20?[a-z0-9-]{1,63}(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[a-z0-9-]{2,63}){1,4}"
    ),
    "ip": regex.compile(r"(?i)(?<![\w:])(?:[0-9a-f]{1,4}::?){2,7}[0-9a-f]{1,4}(?![\w:])"),
    "card": regex.compile(r"(?<![\w.])[0-9]{4}(?:[\x20./_-]{0,2}[0-9]{2,6}){2,5}(?![\w])"),
    "phone": regex.compile(r"(?<![\w.+])\(?[0-9]{2,4}\)?[\x20./-]{1,2}[0-9]{3,4}[\x20./-][0-9]{3,4}(?![\w])"),
}
CONTEXT = {
    "email": ("mail", "e-mail", "email", "contact", "write", "address"),
    "ip": ("ip", "host", "address", "server", "client"),
    "card": ("card", "visa", "mastercard", "credit", "debit", "payment"),
    "phone": ("phone", "tel", "telephone", "call", "mobile", "fax", "cell", "contact"),
}
#: What every loose e-mail address contains.
AT_SIGN = regex.compile(r"@|[(\[][Aa][Tt][)\]]")
#: Share of the proposals above the threshold that are right, on held-out examples.
PRECISION = 0.99


def passes_luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [2 * v - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _is_valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))
    if kind == "card":
        digits = _digits(found)
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 10 <= len(_digits(found)) <= 15


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all data in the strict formats, in order of start."""
    found = []
    for order, kind in enumerate(KINDS):
        if kind == "email" and "@" not in text or kind == "phone" and "+" not in text:
            continue
        found += [(m.start(), order, m.end()) for m in STRICT[kind].finditer(text) if _is_valid(kind, m.group())]
    return sorted(found)


def _describe(text: str, start: int, end: int, kind: int) -> list[float]:
    """Format and context of a proposal, as numbers."""
    found, before = text[start:end], text[max(0, start - 24) : start].lower()
    digits = _digits(found)
    parts = regex.findall("[0-9]+", found)
    word = (regex.findall(r"[\w-]+", before) or [""])[-1]
    marks = {c for c in found if not c.isalnum()}
    return [
        kind,
        len(found),
        len(digits),
        len(parts),
        max(map(len, parts), default=0),
        min(map(len, parts), default=0),
        len(marks),
        "(" in marks,
        "@" in marks or "[" in marks or "(at)" in found.lower(),
        "::" in found,
        found[-1].isalpha(),
        "/" in marks,
        "." in marks,
        bool(digits) and passes_luhn(digits),
        word in CONTEXT[KINDS[kind]],
        any(w in before for w in CONTEXT[KINDS[kind]]),
        digits[:2] in ("19", "20"),
        before.endswith(("$", "€", "£", "#", "no. ", "v", "isbn ")),
    ]


def _example(kind: int, right: bool, r: random.Random) -> str:
    """A made-up sentence part with one piece of data, or something that looks like it."""

    def n(k: int) -> str:
        return "".join(r.choice("0123456789") for _ in range(k))

    def word() -> str:
        return "".join(r.choice("abcdefghiklmnoprstuvw") for _ in range(r.randint(2, 9)))

    lead = r.choice(CONTEXT[KINDS[kind]]) + r.choice([": ", " ", " is "]) if r.random() < (0.7 if right else 0.05) else word() + " "
    if kind == 0:
        at, dot = r.choice([("@", "."), (" (at) ", "."), ("[at]", "[dot]"), (" (at) ", " (dot) ")])
        data = f"{word()}.{word()}{at}{word()}{dot}{r.choice(['com', 'org', 'net', 'de'])}"
        fake = f"{word()} @ {n(2)}.{n(2)}"
    elif kind == 1:
        data = ":".join("%x" % r.randrange(4096, 65536) for _ in range(8)) if r.random() < 0.7 else f"fe80::{r.randrange(65536):x}:{r.randrange(65536):x}"
        fake = r.choice([f"{n(2)}:{n(2)}:{n(2)}", f"{n(1)}:{n(2)}:{n(2)}:{n(2)}"])
    elif kind == 2:
        body = r.choice("3456") + n(14)
        digits = next(body + c for c in "0123456789" if passes_luhn(body + c))
        mark = r.choice([".", "  ", "/", "_"])
        data = mark.join(digits[i : i + 4] for i in range(0, 16, 4))
        fake = r.choice([f"20{n(2)}-{n(2)}-{n(2)} {n(4)}", f"{n(4)} {n(4)} {n(4)}", ".".join([n(4), n(4), n(4), n(4)]), f"{n(4)}-{n(4)}-{n(3)}"])
    else:
        data = r.choice([f"({n(3)}) {n(3)}-{n(4)}", f"{n(3)}-{n(3)}-{n(4)}", f"{n(3)}.{n(3)}.{n(4)}", f"0{n(2)} {n(4)} {n(4)}"])
        fake = r.choice([f"{n(3)} {n(3)} {n(3)}", f"{n(2)}/{n(3)}/{n(4)}", f"19{n(2)} {n(3)} {n(4)}", f"{n(3)}.{n(3)}.{n(3)}", f"{n(3)}-{n(3)}-{n(4)}"])
    return f"{word()} {lead}{data if right else fake} {word()}"


@functools.lru_cache(maxsize=1)
def trained(examples: int = 4000) -> tuple[boosting.Trees, tuple[float, ...]]:
    """Trees and the threshold of each kind, from this many made-up examples."""
    r, rows, truth = random.Random(5), [], []
    for i in range(examples):
        kind, right = i % len(KINDS), r.random() < 0.4
        text = _example(kind, right, r)
        for m in LOOSE[KINDS[kind]].finditer(text):
            rows.append(_describe(text, m.start(), m.end(), kind))
            truth.append(right)
    table, truth = np.array(rows, float), np.array(truth, float)
    held_out = np.random.default_rng(0).random(len(table)) < 0.25
    trees = boosting.fit(table[~held_out], truth[~held_out])
    chance, thresholds = trees.probability(table[held_out]), []
    for kind in range(len(KINDS)):
        own = table[held_out][:, 0] == kind
        by_chance = np.argsort(-chance[own])
        right = np.cumsum(truth[held_out][own][by_chance]) / np.arange(1, own.sum() + 1)
        good = np.flatnonzero(right >= PRECISION)
        thresholds.append(max(0.5, float(chance[own][by_chance][good[-1]])) if len(good) else 1.1)
    return trees, tuple(thresholds)


def added_spans(text: str, strict: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Proposals that the trees accept and that touch no other span; the likeliest go first."""
    proposed = [
        (m.start(), order, m.end())
        for order, kind in enumerate(KINDS)
        if kind != "email" or AT_SIGN.search(text)
        for m in LOOSE[kind].finditer(text)
    ]
    if not proposed:
        return []
    trees, thresholds = trained()
    chance = trees.probability(np.array([_describe(text, a, b, k) for a, k, b in proposed], float))
    likely = sorted((-p, s) for p, s in zip(chance, proposed, strict=True) if p >= thresholds[s[1]])
    if not likely:
        return []
    free, added = np.ones(len(text), bool), []
    for a, _, b in strict:
        free[a:b] = False
    for _, (a, kind, b) in likely:
        if free[a:b].all():
            free[a:b] = False
            added.append((a, kind, b))
    return added


def find(text: Column) -> Column:
    """Struct of ``strict`` and ``spans`` (strict and added ones), both arrays of
    (start, kind, end) by start; ``kind`` counts along KINDS. A null text has none."""
    span = "array<struct<start:int,kind:int,end:int>>"

    @F.pandas_udf(f"strict {span}, spans {span}")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        # Every strict or loose match holds one of these; an IP address may be made of letters only.
        hint = regex.compile(r"[0-9@]|[(\[][Aa][Tt][)\]]|::|[A-Fa-f]:[A-Fa-f]").search

        def named(spans: list[tuple[int, int, int]]) -> list[dict]:
            return [{"start": a, "kind": k, "end": b} for a, k, b in spans]

        for texts in batches:
            rows = []
            for text in texts:
                strict = more = []
                if text and hint(text):
                    strict = strict_spans(text)
                    more = added_spans(text, strict)
                rows.append((named(strict), named(sorted(strict + more))))
            yield pd.DataFrame(rows, columns=["strict", "spans"])

    return found(text)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def number_of(spans: Column, kind: str) -> Column:
    order = KINDS.index(kind)
    return F.size(F.filter(spans, lambda s: s["kind"] == order)).cast("long")


def redact(text: Column) -> Column:
    """The text with ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]`` in place of personal
    data. Spans that overlap become one, named after the first. Null stays null."""

    @F.pandas_udf("string")
    def redacted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([t and _redacted(t) for t in texts], dtype=object)

    return redacted(text)


def _redacted(text: str) -> str:
    strict, parts, at = strict_spans(text), [], 0
    for start, kind, end in sorted(strict + added_spans(text, strict)):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])

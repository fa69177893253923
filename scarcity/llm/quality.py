"""Quality rules, with the frequency of lines across documents.

Word and line statistics of a text are worked out inside its row. Boilerplate
(menus, notices, licence texts) shows as lines that many documents of one host
repeat: lines are normalised and hashed, distinct texts are counted per host and
line, lines above the limits are removed, and a document that has too little left is
rejected. Copies of a text count once, so that copying alone makes no line
boilerplate and deduplication finds a copy to keep. For long lines, which can be most
of a text, near copies count once too; MinHash signatures tell them.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .texts import let, packed, unpacked, word_count

WINDOW = 5
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\f\r"
#: Near copies agree in one of so many bands of so many smallest hashes.
BANDS, BAND_HASHES = 8, 6


@dataclass(frozen=True)
class Rules:
    min_words: int = 10
    max_repeat_percent: int = 20
    #: A line is boilerplate if more than this many distinct texts of its host have it,
    min_documents: int = 10
    #: and more than this share of the host's distinct texts,
    min_share: float = 0.005
    #: In lines of more words than this, near copies of a text count once.
    short_line_words: int = 20


def _repeated_window_words(words: Column) -> Column:
    """Words that lie in a window of five words which occurs more than once."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(found: Column) -> Column:
            def same(e: Column, k: Column) -> Column:
                return F.coalesce(F.get(found, k)["h"] == e["h"], F.lit(False))

            twice = F.filter(found, lambda e, k: same(e, k - 1) | same(e, k + 1))
            return F.sort_array(F.transform(twice, lambda e: e["i"]))

        def length(at: Column) -> Column:
            steps = F.transform(at, lambda p, k: F.least(F.lit(WINDOW), F.get(at, k + 1) - p))
            return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

        return let(let(ordered, positions), length)

    def counted(w: Column) -> Column:
        hashes = F.transform(
            F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])
        )
        repeated = let(
            hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))
        )
        return F.when(F.size(w) > WINDOW, repeated).otherwise(F.lit(0))

    return let(words, counted)


def text_statistics(text: Column) -> dict[str, Column]:
    """Columns with the statistics of one text; a null text counts as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in a five-word window found more than once).
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    return {
        "n_words": word_count(text),
        "word_chars": F.length(F.translate(text, BLANKS, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": _repeated_window_words(words).cast("long"),
    }


def fails_alone(rules: Rules = Rules()) -> Column:
    """Whether the statistics alone reject a document: too short, or too repetitive."""
    repeats = F.col("n_repeat_words") * 100 > F.col("n_words") * rules.max_repeat_percent
    return (F.col("n_words") < rules.min_words) | repeats


def _line_hash(line: Column) -> Column:
    """Lines that differ only in case or spacing hash alike."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, r"[\x20\x09-\x0D]+", " "))))


def _bands(text: Column) -> Column:
    """Hashes of which near copies of a text have at least one in common, very likely."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))

    def windows(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - WINDOW, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))

    def smallest(hashes: Column) -> Column:
        seeds = F.sequence(F.lit(1), F.lit(BANDS * BAND_HASHES))
        return F.transform(seeds, lambda seed: F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, seed))))

    def banded(least: Column) -> Column:
        return F.array(*[F.xxhash64(F.lit(b), F.slice(least, b * BAND_HASHES + 1, BAND_HASHES)) for b in range(BANDS)])

    return let(let(let(words, windows), smallest), banded)


def _in_different_texts(long: DataFrame, lines: DataFrame, docs: DataFrame, rules: Rules) -> DataFrame:
    """Those of the frequent ``long`` lines that stay frequent if near copies count once."""
    members = lines.join(long, ["host", "line"]).groupBy("host", "line", "text", "texts").agg(F.min("key").alias("key"))
    one_each = members.groupBy("host", "text").agg(F.min("key").alias("key"))
    # Rows that share an id can differ in text, hence all three columns.
    bands = stored(
        docs.join(one_each, ["key", "host", "text"], "left_semi").select("host", "text", F.explode(_bands(F.col("whole"))).alias("band"))
    )
    firsts = bands.groupBy("host", "band").agg(F.min("text").alias("family"))
    families = bands.join(firsts, ["host", "band"]).groupBy("host", "text").agg(F.min("family").alias("family"))
    return (
        members.join(families, ["host", "text"])
        .groupBy("host", "line", "texts")
        .agg(F.count_distinct("family").alias("n"))
        .where((F.col("n") > rules.min_documents) & (F.col("n") > F.col("texts") * rules.min_share))
    )


def boilerplate(docs: DataFrame, rules: Rules, key: str, host: str, text: str) -> DataFrame:
    """Per document with boilerplate: the hashes of those lines and how many words
    they hold, repeats within the document included."""
    texts = docs.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"),
        F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
        F.xxhash64(F.coalesce(text, F.lit(""))).alias("text"),
        F.col(text).alias("whole"),
    )
    lines = stored(
        texts.select("key", "host", "text", F.explode(F.split("whole", "\n", -1)).alias("line"))
        .withColumn("words", word_count(F.col("line")))
        .where("words > 0")
        .groupBy("key", "host", "text", _line_hash(F.col("line")).alias("line"))
        .agg(F.sum("words").alias("words"), (F.max("words") > rules.short_line_words).alias("long"))
    )
    frequent = stored(
        lines.groupBy("host", "line", "long")
        .agg(F.count_distinct("text").alias("n"))
        .where(F.col("n") > rules.min_documents)
        .join(texts.groupBy("host").agg(F.count_distinct("text").alias("texts")), "host")
        .where(F.col("n") > F.col("texts") * rules.min_share)
    )
    long = frequent.where("long").select("host", "line", "texts")
    frequent = frequent.where("not long").select("host", "line")
    if not long.isEmpty():
        frequent = frequent.union(_in_different_texts(long, lines, texts, rules).select("host", "line"))
    return (
        lines.join(frequent, ["host", "line"], "left_semi")
        .groupBy("key")
        .agg(F.collect_set("line").alias("boilerplate"), F.sum("words").alias("boilerplate_words"))
    )


def judge(
    docs: DataFrame, rules: Rules = Rules(), key: str = "doc_id", host: str = "source", text: str = "text"
) -> DataFrame:
    """Add the text statistics, ``base_failed``, ``boilerplate`` (hashes of lines to
    remove, null if none) and ``kept``.

    Rows that share a text count once for their host; a row without an id is judged
    by its own text alone. A null text counts as empty. Existing columns
    with an added name are replaced.
    """
    found = boilerplate(docs, rules, key, host, text).withColumnRenamed("key", "_key")
    added = ["boilerplate", "boilerplate_words"]
    judged = docs.drop(*added).withColumns(text_statistics(F.col(text))).withColumn("base_failed", fails_alone(rules))
    left = F.col("n_words") - F.coalesce(F.col("boilerplate_words"), F.lit(0))
    return (
        judged.join(found, judged[key] == found["_key"], "left")
        .withColumn("kept", ~F.col("base_failed") & (left >= rules.min_words))
        .drop("_key", "boilerplate_words")
    )


def without_boilerplate(text: Column, boilerplate: Column) -> Column:
    """The text without its boilerplate lines."""
    rest = F.filter(F.split(text, "\n", -1), lambda line: ~F.array_contains(boilerplate, _line_hash(line)))
    return F.when(boilerplate.isNull(), text).otherwise(F.array_join(rest, "\n"))


def clean(
    docs: DataFrame, rules: Rules = Rules(), key: str = "doc_id", host: str = "source", text: str = "text"
) -> DataFrame:
    """The documents that pass the rules, without their boilerplate lines."""
    used = (key, host, text)
    judged = judge(packed(docs, *used), rules, *used).where("kept")
    return unpacked(judged.withColumn(text, without_boilerplate(F.col(text), F.col("boilerplate"))), docs, *used)

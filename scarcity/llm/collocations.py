"""Phrases whose words occur together more often than apart, from a prefix-free parse.

A text is cut into chunks wherever a window of its words has a chosen hash, so equal
passages fall into equal chunks wherever they stand. A chunk ends with the window that
begins the next one. The distinct chunks with their frequencies form a dictionary, much
smaller than a corpus full of copies, and phrases are counted there only: each by its
first word, and not in the window that the next chunk repeats. Single words are counted
on the way, while the texts are cut.

Each place is told once, with the words that follow it there up to the next rare word: no
phrase with a rare word can be frequent. Sorted, these contexts bring equal phrases side by
side as their beginnings, so phrases of all lengths are counted in one pass over them, and
only frequent ones are spelled out. The rows are at most as many as the words of the
dictionary, however many phrases turn out frequent.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: Words in a chunk, on average.
PERIOD = 32
#: Words that a worker remembers the hashes and counts of; it starts afresh beyond.
REMEMBERED = 500_000
#: Bytes of chunks whose equal contexts are told together.
SECTION = 8_000_000
#: Contexts in order whose beginnings are counted together.
ORDERED = 500_000
#: Shares of a group that are ranked apart before the best of all.
SHARES = 64
BREAK = b"\n"
ENDS = b".,;:!?\n\x0b\x0c\r"
FOLDED = bytes.maketrans(ascii_uppercase.encode() + b"\t" + ENDS, ascii_lowercase.encode() + b" " + BREAK * len(ENDS))


@dataclass(frozen=True)
class Mining:
    #: Words in the longest phrase; chunks overlap by one less.
    longest: int = 5
    #: Occurrences that a phrase needs.
    least: int = 100
    #: A phrase goes if a longer one around it has this percentage of its occurrences.
    absorbed_percent: int = 100
    #: Phrases reported for each group.
    best: int = 2000


class _Hashes(dict):
    """64-bit hash of each token; the same in every task."""

    def __missing__(self, token: bytes) -> int:
        self[token] = found = xxhash.xxh3_64_intdigest(token)
        return found

    def of(self, tokens: list[bytes]) -> np.ndarray:
        if len(self) > REMEMBERED:
            self.clear()
        return np.fromiter(map(self.__getitem__, tokens), np.uint64, len(tokens))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def tokenized(text: bytes) -> list[bytes]:
    """Words, and a line feed at the end of a piece of text."""
    return list(filter(None, text.translate(FOLDED).replace(BREAK, b" \n ").split(b" ")))


def chunks(text: bytes, overlap: int, hashes: _Hashes) -> Iterator[tuple[bytes, int]]:
    """(tokens, number of own tokens) of each chunk; own tokens are those before the next chunk begins."""
    return _cut(tokenized(text), overlap, hashes)


def _cut(tokens: list[bytes], overlap: int, hashes: _Hashes) -> Iterator[tuple[bytes, int]]:
    start = 0
    if len(tokens) > overlap:
        h, last = hashes.of(tokens), len(tokens) - overlap
        windows = sum(h[i : last + i + 1] * np.uint64(2 * i + 3) for i in range(overlap))
        for after in (np.flatnonzero(_mixed(windows[1:]) % np.uint64(PERIOD) == 0) + 1).tolist():
            yield b" ".join(tokens[start : after + overlap]), after - start
            start = after
    if tokens:
        yield b" ".join(tokens[start:]), len(tokens) - start


def parse(texts: DataFrame, overlap: int) -> DataFrame:
    """The dictionary of chunks of ``texts`` (``lang``, ``text``): ``lang``, ``chunk``, ``own``
    and ``copies``, how often the chunk occurs. Rows with no ``own`` tokens are single words
    and how often these occur."""
    columns = ["lang", "chunk", "own", "copies"]

    def counted(words: dict[str, Counter]) -> pd.DataFrame:
        rows = [(lang, word, 0, f) for lang, own in words.items() for word, f in own.items() if word != BREAK]
        return pd.DataFrame(rows, columns=columns)

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, words, rows = _Hashes(), defaultdict(Counter), []
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                tokens = tokenized(text.encode("utf-8", "surrogatepass"))
                words[lang].update(tokens)
                rows += [(lang, *chunk, 1) for chunk in _cut(tokens, overlap, hashes)]
                if len(rows) > 50_000:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
                if sum(map(len, words.values())) > REMEMBERED:
                    yield counted(words)
                    words.clear()
        yield pd.DataFrame(rows, columns=columns)
        yield counted(words)

    found = texts.mapInPandas(parsed, "lang string, chunk binary, own int, copies long")
    return found.groupBy("lang", "chunk", "own").agg(F.sum("copies").alias("copies"))


@dataclass
class _Section:
    """The tokens of many chunks of one group, with a break after each chunk."""

    tokens: list[bytes]
    #: Occurrences in the corpus of what begins at a token; 0 for breaks and repeated windows.
    weights: np.ndarray

    @classmethod
    def of(cls, part: pd.DataFrame) -> _Section:
        tokens = b" \n ".join(part["chunk"]).split(b" ")
        sizes = np.array([chunk.count(b" ") + 2 for chunk in part["chunk"]])
        ends = np.cumsum(sizes)
        place = np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)
        weights = np.where(place < np.repeat(part["own"], sizes), np.repeat(part["copies"], sizes), 0)[:-1]
        return cls(tokens, weights)


def _gathered(batches: Iterator[pd.DataFrame], size: Callable[[pd.DataFrame], int], most: int) -> Iterator[pd.DataFrame]:
    """Larger batches, each of about ``most`` in ``size``."""
    held, total = [], 0
    for batch in batches:
        held.append(batch)
        total += size(batch)
        if total > most:
            yield pd.concat(held)
            held, total = [], 0
    if total:
        yield pd.concat(held)


def _sections(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, _Section]]:
    for section in _gathered(batches, lambda batch: int(batch["chunk"].str.len().sum()), SECTION):
        for lang, part in section.groupby("lang"):
            yield lang, _Section.of(part)


def _group(lang: str) -> np.uint64:
    return np.uint64(xxhash.xxh3_64_intdigest(lang.encode("utf-8", "surrogatepass"), 1))


def with_prints(words: DataFrame) -> DataFrame:
    """Add ``print``, a hash of ``lang`` and ``phrase``, to single words."""

    def printed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _Hashes()
        for batch in batches:
            groups = np.fromiter(map(_group, batch["lang"]), np.uint64, len(batch))
            yield batch.assign(print=(hashes.of(batch["phrase"].tolist()) ^ groups).view(np.int64))

    return words.mapInPandas(printed, "lang string, phrase binary, f long, print long")


class _Packing:
    """Contexts as a few whole numbers, each of as many words as the size of the vocabulary allows.

    A word is its place in the sorted prints of all frequent words, from 1; 0 stands for none. Earlier
    words have the higher bits, so contexts that begin alike stand together in order.
    """

    def __init__(self, prints: np.ndarray, longest: int):
        self.longest = longest
        #: The last entry only stops the search.
        self.prints = np.append(np.sort(prints), np.iinfo(np.int64).max)
        self.bits = len(self.prints).bit_length()
        each = 63 // self.bits
        self.slots = [(i // each, (each - 1 - i % each) * self.bits) for i in range(longest)]
        self.columns = [f"words{i}" for i in range(self.slots[-1][0] + 1)]

    def numbers(self, prints: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.prints, prints)
        return np.where(self.prints[at] == prints, at + 1, 0)

    def packed(self, numbers: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
        """The context of each place ``at``, which ends before the first 0."""
        columns, goes_on = [np.zeros(len(at), np.int64) for _ in self.columns], True
        for i, (column, shift) in enumerate(self.slots):
            word = numbers[at + i] * goes_on
            columns[column] |= word << shift
            goes_on = word > 0
        return columns

    def unpacked(self, rows: pd.DataFrame) -> list[np.ndarray]:
        """The numbers of all first words, of all second words, and so on."""
        columns = [rows[c].to_numpy(np.int64) for c in self.columns]
        return [columns[c] >> shift & ((1 << self.bits) - 1) for c, shift in self.slots]


def contexts(dictionary: DataFrame, packing: _Packing) -> DataFrame:
    """The frequent words from each place on, packed, and ``f``, how often they stand so in the corpus.
    A place has one row at most; a phrase of one word has none."""

    def told(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _Hashes()
        for lang, section in _sections(batches):
            numbers = packing.numbers((hashes.of(section.tokens) ^ _group(lang)).view(np.int64))
            numbers = np.append(numbers, np.zeros(packing.longest, np.int64))
            at = np.flatnonzero((section.weights > 0) & (numbers[: len(section.tokens)] > 0) & (numbers[1 : len(section.tokens) + 1] > 0))
            if len(at):
                columns = packing.packed(numbers, at)
                order = np.lexsort(columns[::-1])
                columns = [c[order] for c in columns]
                starts = np.flatnonzero(np.r_[True, np.any([c[1:] != c[:-1] for c in columns], axis=0)])
                f = np.add.reduceat(section.weights[at][order], starts)
                yield pd.DataFrame({name: c[starts] for name, c in zip(packing.columns, columns, strict=True)} | {"f": f})

    return dictionary.mapInPandas(told, ", ".join(f"{c} long" for c in [*packing.columns, "f"]))


def frequent_beginnings(found: DataFrame, packing: _Packing, least: int) -> DataFrame:
    """``prints`` of the words and ``f`` of each phrase that begins at least ``least`` contexts."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _gathered(batches, len, ORDERED):
            order = np.lexsort([batch[c] for c in packing.columns[::-1]])
            words, f = [w[order] for w in packing.unpacked(batch)], batch["f"].to_numpy(np.int64)[order]
            first = batch[packing.columns[0]].to_numpy()[order]
            new = np.r_[True, words[0][1:] != words[0][:-1]]
            for size in range(2, packing.longest + 1):
                last = words[size - 1]
                new[1:] |= last[1:] != last[:-1]
                starts = np.flatnonzero(new)
                sums = np.add.reduceat(f, starts)
                # What begins like the first or the last context may go on in another batch.
                told = (sums >= least) | (first[starts] == first[0]) | (first[starts] == first[-1])
                told[[0, -1]] = True
                told &= last[starts] > 0
                prints = packing.prints[np.column_stack([w[starts[told]] for w in words[:size]]) - 1]
                yield pd.DataFrame({"prints": pd.Series(list(prints), dtype=object), "f": sums[told]})

    # Contexts with the same first two words meet. One column is sorted far faster than several; the rest is ordered above.
    pair = F.shiftright(packing.columns[0], packing.slots[1][1])
    in_order = found.repartition(pair).sortWithinPartitions(packing.columns[0])
    sums = in_order.mapInPandas(counted, "prints array<long>, f long").groupBy("prints").agg(F.sum("f").alias("f"))
    return sums.where(F.col("f") >= least)


def count_phrases(dictionary: DataFrame, how: Mining) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``phrase`` and ``f`` of all phrases of one to ``longest`` words that occur
    often enough, and the number of all words per ``lang``."""
    all_words = stored(dictionary.where("own = 0").select("lang", F.col("chunk").alias("phrase"), F.col("copies").alias("f")))
    words = stored(with_prints(all_words.where(F.col("f") >= how.least)))
    # Eight bytes for each frequent word; of n words, n / least at most are frequent.
    packing = _Packing(words.select("print").toPandas()["print"].to_numpy(np.int64), how.longest)
    longer = frequent_beginnings(contexts(dictionary.where("own > 0"), packing), packing, how.least)
    word = F.struct("place", F.col("phrase").cast("string").alias("word"))
    spelled = (
        longer.select("prints", "f", F.posexplode("prints").alias("place", "print"))
        .join(words.select("print", "lang", "phrase"), "print")
        .groupBy("lang", "prints", "f")
        .agg(F.array_join(F.array_sort(F.collect_list(word))["word"], " ").alias("phrase"))
    )
    found = words.select("lang", F.col("phrase").cast("string").alias("phrase"), "f").union(spelled.select("lang", "phrase", "f"))
    return stored(found), all_words.groupBy("lang").agg(F.sum("f").alias("n"))


def collocations(docs: DataFrame, how: Mining = Mining(), text: str = "text", group: str = "lang") -> DataFrame:
    """The best phrases of each group of ``docs``: ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` and ``score``.

    Letters A-Z count as lower case. A phrase lies between the punctuation marks
    ``.,;:!?`` and line ends. It occurs ``a`` times among ``n`` words; cut in two at its weakest
    point, its parts occur ``l`` and ``r`` times, and ``score`` is 1000 * a * n / (l * r), rounded
    down. Scores come from exact decimals. A null group is ``und``; null and empty texts hold no phrase,
    and repeated rows count each time. A worker holds one text's words at a time.
    """
    named = docs.where(F.col(text) != "").select(F.coalesce(group, F.lit("und")).alias("lang"), F.col(text).alias("text"))
    found, totals = count_phrases(stored(parse(named, how.longest - 1)), how)
    words = F.split("phrase", " ")
    split = found.select("lang", "phrase", F.col("f").alias("a"), words.alias("w")).where(F.size("w") > 1)

    def part(start: str, size: str) -> Column:
        return F.expr(f"array_join(slice(w, {start}, {size}), ' ')")

    cuts = split.select("*", F.explode(F.expr("sequence(1, size(w) - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", part("1", "k").alias("first"), part("k + 1", "size(w) - k").alias("rest")
    )
    known = found.select("lang", "phrase", "f")
    cuts = (
        cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
        .join(known.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
        .join(totals, "lang")
    )
    exact = {name: f"cast({name} as decimal(18, 0))" for name in "alrn"}
    score = F.expr(f"(1000 * {exact['a']} * {exact['n']}) div ({exact['l']} * {exact['r']})").cast("long")
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r", "n")).alias("cut"))
    # Phrases of two words and more inside longer ones, with the most frequent of those.
    inner = (
        split.where(F.size("w") > 2)
        .select("*", F.explode(F.expr("sequence(2, size(w) - 1)")).alias("size"))
        .select("*", F.explode(F.expr("sequence(1, size(w) - size + 1)")).alias("start"))
        .groupBy("lang", part("start", "size").alias("phrase"))
        .agg(F.max("a").alias("around"))
    )
    absorbed = F.coalesce(100 * F.col("around") >= how.absorbed_percent * F.col("cut.a"), F.lit(False))
    scored = weakest.join(inner, ["lang", "phrase"], "left").where(~absorbed).select("lang", "phrase", "cut.*")
    # The best of each share of a group first, so that no task ranks a whole group.
    best_first, share = [F.desc("score"), F.desc("a"), "phrase"], F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
    ranked = scored
    for keys in (["lang", share], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*best_first))
        ranked = ranked.withColumn("rank", place).where(F.col("rank") <= how.best)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

"""Exact BPE token counts at every prefix of a text.

For a vocabulary with word-end tokens, the count of a word comes from dynamic
programming over its prefixes. The last token of a prefix is the only
vocabulary token that ends there and follows the last token of the shorter
prefix in a valid pair, that is, a pair which byte-pair encoding leaves as it
is. Each prefix therefore adds one token to a shorter prefix whose count is
known already. Short words that start alike share their prefixes; a long word needs
only the counts of its latest prefixes, as far back as a token reaches.

The stored counts answer "how many tokens has this text up to here" and "where
must it be cut for a budget" without encoding anything again.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from array import array
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Distinct words and prefixes that a worker remembers; it starts afresh beyond.
REMEMBERED = 300_000
#: Longer words (in bytes, or letters) are counted afresh each time, in little memory.
LONG = 100


def _byte_letters() -> dict[str, int]:
    """The printable letters by which vocabulary files write the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordEndTokenizer:
    """Counts tokens of a lower-casing BPE vocabulary with word ends."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        end = model["end_of_word_suffix"]
        letters = _byte_letters()

        def unit(token: str) -> tuple[bytes, bool]:
            closed = token.endswith(end) and token != end
            return bytes(letters[c] for c in (token[: -len(end)] if closed else token)), closed

        self.ranks: dict[tuple, int] = {}
        self.made: dict[tuple, tuple[bytes, int]] = {}
        self.inner = {bytes([b]) for b in range(256)}
        self.final = set(self.inner)
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            a, (b, closed) = unit(left)[0], unit(right)
            self.ranks[a, b, closed] = rank
            self.made[a + b, closed] = (a, rank)
            (self.final if closed else self.inner).add(a + b)
        self.longest = max(map(len, self.inner | self.final))
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"]).findall
        added = [t["content"] for t in spec["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, added))) if added else None
        self.words = _Counts(self._count)
        self.prefixes: dict[bytes, tuple[bytes, int]] = {}
        self.valid: dict[tuple, bool] = {}
        self.reached: dict[tuple, bool] = {}
        self.edges: dict[tuple, list] = {}

    def _merged(self, data: bytes, closed: bool) -> list[bytes]:
        """Plain byte-pair encoding, for strings as short as a token."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            last = len(parts) - 2
            rank, i = min(
                (self.ranks.get((parts[i], parts[i + 1], closed and i == last), 1 << 40), i) for i in range(last + 1)
            )
            if rank == 1 << 40:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _whole(self, token: bytes, closed: bool) -> bool:
        """Whether byte-pair encoding makes one token of these bytes."""
        known = self.reached.get((token, closed))
        if known is None:
            known = self.reached[token, closed] = len(self._merged(token, closed)) == 1
        return known

    def _edge(self, token: bytes, closed: bool, right: bool) -> list[tuple[bytes, bool, int]]:
        """The parts that stood at one edge of ``token`` while it was merged, each
        with the rank of the merge that took it in."""
        known = self.edges.get((token, closed, right))
        if known is None:
            known, part, shut, taken = [], token, closed, 1 << 40
            while True:
                known.append((part, shut, taken))
                if len(part) == 1:
                    break
                first, taken = self.made[part, shut]
                part, shut = (part[len(first) :], shut) if right else (first, False)
            self.edges[token, closed, right] = known
        return known

    def _fits(self, before: bytes, token: bytes, closed: bool) -> bool:
        """Whether byte-pair encoding leaves ``before`` and ``token`` as they are:
        no merge across their border comes before the merges on either side."""
        key = (before, token, closed)
        known = self.valid.get(key)
        if known is None:
            if len(self.valid) > REMEMBERED:
                self.valid.clear()
            known, rank = self._whole(token, closed), self.ranks.get
            if known and before:
                facing = self._edge(token, closed, False)
                known = not any(
                    (r := rank((a, b, shut))) is not None and r < a_taken and r <= b_taken
                    for a, _, a_taken in self._edge(before, False, True)
                    for b, shut, b_taken in facing
                )
            self.valid[key] = known
        return known

    def _last(self, word: bytes, end: int, closed: bool, known: Callable[[int], tuple[bytes, int]]) -> tuple[bytes, int]:
        """Last token and token count of the first ``end`` bytes of ``word``; ``known``
        gives those of a shorter prefix by its length."""
        vocabulary = self.final if closed else self.inner
        for start in range(max(0, end - self.longest), end):
            token = word[start:end]
            if token in vocabulary:
                before, count = known(start) if start else (b"", 0)
                if self._fits(before, token, closed):
                    return token, count + 1
        raise ValueError(f"the vocabulary can't encode {word[max(0, end - self.longest) : end]!r}")

    def _count(self, piece: str) -> int:
        word, prefixes = piece.encode("utf-8", "surrogatepass"), self.prefixes
        if len(word) > LONG:
            return self._count_long(word)
        if len(prefixes) > REMEMBERED:
            prefixes.clear()
        known = len(word) - 1
        while known > 0 and word[:known] not in prefixes:
            known -= 1

        def shared(n: int) -> tuple[bytes, int]:
            return prefixes[word[:n]]

        for end in range(known + 1, len(word)):
            prefixes[word[:end]] = self._last(word, end, False, shared)
        return self._last(word, len(word), True, shared)[1]

    def _count_long(self, word: bytes) -> int:
        latest: deque[tuple[bytes, int]] = deque([(b"", 0)], self.longest)
        for end in range(1, len(word)):
            latest.append(self._last(word, end, False, lambda n: latest[n - end]))
        return self._last(word, len(word), True, lambda n: latest[n - len(word)])[1]

    @staticmethod
    def normalised(text: str) -> str:
        """Composed and lower-cased letter by letter, as the vocabulary expects."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower()

    def count(self, text: str) -> int:
        if self.special and "<|" in text:
            parts = self.special.split(text)
            return len(parts) - 1 + sum(sum(map(self.words.__getitem__, self.pieces(self.normalised(p)))) for p in parts)
        return sum(map(self.words.__getitem__, self.pieces(self.normalised(text))))

    def prefix_counts(self, text: str) -> array:
        """Token count of every prefix of the normalised text, the empty one first."""
        text, counts, total = self.normalised(text), array("i", [0]), 0
        starts = [0, *(m.end() for m in self.special.finditer(text))] if self.special else [0]
        ends = [*(m.start() for m in self.special.finditer(text)), len(text)] if self.special else [len(text)]
        for start, end in zip(starts, ends, strict=True):
            while len(counts) <= start:  # inside a special token, its letters count as text
                counts.append(total + self._plain(text[ends[starts.index(start) - 1] : len(counts)]))
            if start:
                total += 1
                counts[start] = total
            at = start
            for piece in self.pieces(text[start:end]):
                at = text.index(piece, at)
                while len(counts) <= at:
                    counts.append(total)
                for stop in range(1, len(piece)):
                    counts.append(total + self._plain(piece[:stop]))
                total += self.words[piece]
                counts.append(total)
                at += len(piece)
            while len(counts) <= end:
                counts.append(total)
        return counts

    def _plain(self, part: str) -> int:
        return sum(map(self.words.__getitem__, self.pieces(part)))


class _Counts(dict):
    """Counts by word, worked out when first asked for."""

    def __init__(self, count):
        super().__init__()
        self.count = count

    def __missing__(self, word: str) -> int:
        if len(word) > LONG:
            return self.count(word)
        if len(self) > REMEMBERED:
            self.clear()
        n = self[word] = self.count(word)
        return n


@functools.lru_cache(maxsize=2)
def _tokenizer(file_name: str) -> WordEndTokenizer:
    with open(SparkFiles.get(file_name), encoding="utf-8") as f:
        return WordEndTokenizer(f.read())


def ship_file(df: DataFrame, path: str) -> str:
    """Send a vocabulary file to every executor; returns the name to open it by."""
    df.sparkSession.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", to: str = "n_tokens") -> DataFrame:
    """Add the exact token count of every whole text; a null text counts as empty.

    All columns and rows stay, in place: nothing is shuffled. A column named
    like ``to`` is replaced.
    """
    name = ship_file(docs, vocabulary)

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = _tokenizer(name).count
        for texts in batches:
            yield pd.Series([count(t) if t else 0 for t in texts], dtype="int64")

    return docs.withColumn(to, counted(F.col(text)))


def count_prefixes(docs: DataFrame, vocabulary: str, text: str = "text", to: str = "prefix_tokens") -> DataFrame:
    """Add an array with the token count of every prefix of the text: entry i is
    for its first i characters, composed and lower-cased as the vocabulary
    expects. A null text has the one entry 0."""
    name = ship_file(docs, vocabulary)

    @F.pandas_udf("array<int>")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = _tokenizer(name).prefix_counts
        for texts in batches:
            yield pd.Series([np.frombuffer(counts(t or ""), dtype=np.int32) for t in texts])

    return docs.withColumn(to, counted(F.col(text)))


def tokens_of_prefix(prefix_tokens: Column, n_chars: Column) -> Column:
    """Tokens of the first ``n_chars`` characters, from the stored counts."""
    return F.element_at(prefix_tokens, F.least(n_chars, F.size(prefix_tokens) - 1).cast("int") + 1)


def longest_prefix(prefix_tokens: Column, budget: int) -> Column:
    """Characters of the longest prefix with at most ``budget`` tokens."""
    within = F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i))
    return F.array_max(within)

"""Languages of words and texts, also where a text switches between them.

A linear-chain conditional random field labels each word. A word's affixes, its
character n-grams and the word itself (the lexicon) speak for languages; learned
transitions say how readily the language changes from word to word. The
forward-backward algorithm gives each word's probabilities, and a text's language
is the one with the most expected words.

Training texts carry one label each. To learn transitions, passages of texts in
different languages are spliced into sequences that switch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURE_BITS = 16
#: Distinct words that a worker remembers; it starts afresh beyond.
REMEMBERED = 200_000
UNKNOWN = "und"
#: Punctuation that may stand around a word.
MARKS = "\"'.,;:!?()[]{}<>*#-_/\\|«»„“”‘’¿¡…"


@dataclass(frozen=True)
class Training:
    #: Labelled texts (about) taken of each language; their whole text is used.
    texts_per_language: int = 150
    sequence_words: int = 48
    #: Chance that a training sequence changes to another text after a word.
    switch: float = 0.04
    rounds: int = 25
    rate: float = 0.3


def letters(word: str) -> str:
    """The word in lower case without the marks around it; empty if it has no letter."""
    if not word.isalpha():
        word = word.strip(MARKS)
        if not any(map(str.isalpha, word)):
            return ""
    return word.lower()


@dataclass
class Features:
    """Hashed features of many words: each word itself, its affixes of up to four bytes and
    all of its character trigrams, however long it is."""

    numbers: np.ndarray
    #: Where the features of each word begin.
    starts: np.ndarray

    @classmethod
    def of(cls, words: list[str]) -> Features:
        marked = [f"^{letters(word)}$".encode("utf-8", "surrogatepass") for word in words]
        data = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint64)
        sizes = np.fromiter(map(len, marked), np.int64, len(marked))
        ends = np.cumsum(sizes)
        begins = ends - sizes
        place = np.arange(len(data)) - np.repeat(begins, sizes)
        powers = np.cumprod(np.full(max(sizes, default=1), 0x9E3779B97F4A7C15, np.uint64))
        codes = [np.add.reduceat(data * powers[place], begins) if len(words) else data]
        for step, edge in ((1, begins), (-1, ends - 1)):
            code = np.zeros(len(words), np.uint64)
            for n in range(4):
                code = code * np.uint64(256) + data[np.clip(edge + step * n, begins, ends - 1)]
                if n:
                    codes.append(code + np.uint64((step + 2) << 40 | n << 48))
        fixed, starts = len(codes), begins + np.arange(len(words)) * (len(codes) - 2)
        numbers = np.empty(len(data) + len(words) * (fixed - 2), np.uint64)
        for i, code in enumerate(codes):
            numbers[starts + i] = code
        inside = np.flatnonzero(place < np.repeat(sizes, sizes) - 2)
        trigrams = data[inside] | data[inside + 1] << np.uint64(8) | data[inside + 2] << np.uint64(16)
        numbers[(np.repeat(starts, sizes) + fixed + place)[inside]] = trigrams
        mixed = (numbers ^ (numbers >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return cls((mixed >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), starts)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the weights of each word's features, for every label."""
        return np.add.reduceat(weights[self.numbers], self.starts)

    def totals(self, by_word: np.ndarray) -> np.ndarray:
        """Sum over the words with each feature, for every label."""
        counts = np.diff(self.starts, append=len(self.numbers))
        return np.stack([np.bincount(self.numbers, np.repeat(column, counts), 1 << FEATURE_BITS) for column in by_word.T], 1)


def forward_backward(scores: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Label probabilities at each place of sequences laid out (place, sequence, label).

    ``scores`` are positive word scores and ``steps`` the transition probabilities.
    Returns the probabilities and the normalised forward and backward values.
    """
    ahead, back = np.empty_like(scores), np.ones_like(scores)
    state = scores[0] / scores[0].sum(axis=1, keepdims=True)
    ahead[0] = state
    for t in range(1, len(scores)):
        state = (state @ steps) * scores[t]
        state /= state.sum(axis=1, keepdims=True)
        ahead[t] = state
    state, turned = back[-1], np.ascontiguousarray(steps.T)
    for t in range(len(scores) - 2, -1, -1):
        state = (scores[t + 1] * state) @ turned
        state /= state.sum(axis=1, keepdims=True)
        back[t] = state
    likely = ahead * back
    return likely / likely.sum(axis=2, keepdims=True), ahead, back


@dataclass
class Model:
    labels: list[str]
    weights: np.ndarray
    steps: np.ndarray

    @property
    def name(self) -> tuple:
        """Equal for equal models."""
        return (*self.labels, crc32(self.weights.tobytes()), crc32(self.steps.tobytes()))


def fit(texts: list[tuple[str, str]], how: Training = Training()) -> Model | None:
    """Train on (text, label) pairs; None if they hold no word."""
    labels = sorted({label for _, label in texts})
    rng = np.random.default_rng(0)
    numbers: dict[str, int] = {}
    coded = []
    for text, label in texts:
        words = [w for w in text.split() if any(map(str.isalpha, w))]
        if words:
            coded.append((np.array([numbers.setdefault(w, len(numbers)) for w in words]), labels.index(label)))
    if not coded:
        return None
    features, n, length = Features.of(list(numbers)), len(labels), how.sequence_words
    count = max(64, min(2000, sum(len(words) for words, _ in coded) // length))
    by_label = [[words for words, label in coded if label == i] for i in range(n)]
    present = [i for i in range(n) if by_label[i]]
    words, truth = np.zeros((length, count), np.int64), np.zeros((length, count), np.int64)
    for s in range(count):
        t = 0
        while t < length:
            label = present[rng.integers(len(present))]
            source = by_label[label][rng.integers(len(by_label[label]))]
            run = min(length - t, int(rng.geometric(how.switch)), len(source))
            start = rng.integers(len(source) - run + 1)
            words[t : t + run, s], truth[t : t + run, s] = source[start : start + run], label
            t += run
    weights, moves = np.zeros((1 << FEATURE_BITS, n)), np.zeros((n, n))
    speed_w, speed_m = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    right = np.eye(n)[truth]
    changes = sum(right[t].T @ right[t + 1] for t in range(length - 1))
    for _ in range(how.rounds):
        steps = np.exp(moves - moves.max())
        scores = features.scores(weights)
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))[words] + 1e-12
        likely, ahead, back = forward_backward(scores, steps)
        by_word = np.stack([np.bincount(words.ravel(), (right - likely)[..., i].ravel(), len(numbers)) for i in range(n)], 1)
        slope = features.totals(by_word) - 0.05 * weights
        expected = np.zeros((n, n))
        for t in range(length - 1):
            after = scores[t + 1] * back[t + 1]
            total = np.einsum("si,ij,sj->s", ahead[t], steps, after)
            expected += steps * ((ahead[t] / total[:, None]).T @ after)
        speed_w += slope**2
        weights += how.rate * slope / np.sqrt(speed_w)
        slope = changes - expected - 0.05 * moves
        speed_m += slope**2
        moves += how.rate * slope / np.sqrt(speed_m)
    return Model(labels, weights.astype(np.float32), np.exp(moves - moves.max()).astype(np.float32))


class Labeller:
    """Applies a model to whole texts, many at a time."""

    def __init__(self, model: Model):
        self.model = model
        self.numbers: dict[str, int] = {}
        self.scores = np.ones((1, len(model.labels)), np.float32)

    def _coded(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Row of ``scores`` for every word; row 0 is for words without letters."""
        if len(self.numbers) > REMEMBERED:
            self.numbers, self.scores = {}, self.scores[:1]
        known, fresh = self.numbers, []
        for word in {w for words in texts for w in words}.difference(known):
            if any(map(str.isalpha, word)):
                known[word] = len(self.scores) + len(fresh)
                fresh.append(word)
            else:
                known[word] = 0
        if fresh:
            added = Features.of(fresh).scores(self.model.weights)
            self.scores = np.vstack([self.scores, np.exp(added - added.max(axis=1, keepdims=True)) + 1e-12])
        return [np.fromiter(map(known.__getitem__, words), np.int32, len(words)) for words in texts]

    def expected_words(self, texts: list[str]) -> np.ndarray:
        """Expected number of words in each language, a row per text."""
        coded = self._coded([t.split() for t in texts])
        order, found = sorted(range(len(texts)), key=lambda i: len(coded[i])), np.zeros((len(texts), len(self.model.labels)))
        while order:
            longest = len(coded[order[-1]])
            if not longest:
                break
            part = order[-max(1, min(256, 1_000_000 // longest)) :]
            del order[-len(part) :]
            words = np.zeros((longest, len(part)), np.int32)
            for column, i in enumerate(part):
                words[: len(coded[i]), column] = coded[i]
            likely, _, _ = forward_backward(self.scores[words], self.model.steps)
            found[part] = np.einsum("tsl,ts->sl", likely, (words > 0).astype(np.float32))
        return found


_LABELLERS: dict[tuple, Labeller] = {}


def _labeller(model: Model) -> Labeller:
    """The worker's labeller for a model, with the words it knows from earlier tasks."""
    if model.name not in _LABELLERS:
        _LABELLERS.clear()
        _LABELLERS[model.name] = Labeller(model)
    return _LABELLERS[model.name]


def train(docs: DataFrame, how: Training = Training(), text: str = "text", label: str = "lang") -> Model | None:
    """Fit a model on a sample of the labelled texts, drawn by their hash. A text that repeats
    counts once."""
    labelled = docs.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(F.col(text).alias("t"), F.col(label).alias("l"))
    sizes = {r["l"]: r["count"] for r in labelled.groupBy("l").count().collect()}
    if not sizes:
        return None
    parts = 1 << 20
    share = F.coalesce(
        *[F.when(F.col("l") == name, int(parts * min(1.0, how.texts_per_language / n))) for name, n in sizes.items()]
    )
    chosen = labelled.withColumn("hash", F.xxhash64("t")).where(F.pmod("hash", F.lit(parts)) < share)
    sample = chosen.groupBy("l", "hash").agg(F.first("t").alias("t")).orderBy("l", "hash")
    return fit([(r["t"], r["l"]) for r in sample.collect()], how)


def detect(text: Column, model: Model | None) -> Column:
    """Struct of the text's ``language`` and ``score``, its share of the expected words.
    A text that is null or has no letter is "und" with score 0, as is every text
    without a model."""

    @F.pandas_udf("language string, score double")
    def detected(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labeller = _labeller(model) if model else None
        for texts in batches:
            for start in range(0, len(texts), 1000):
                part = [t or "" for t in texts[start : start + 1000]]
                if labeller is None:
                    yield pd.DataFrame({"language": [UNKNOWN] * len(part), "score": 0.0})
                    continue
                expected = labeller.expected_words(part)
                total, best = expected.sum(axis=1), expected.argmax(axis=1)
                names = np.where(total > 0, np.array(model.labels, object)[best], UNKNOWN)
                yield pd.DataFrame({"language": names, "score": np.minimum(1, expected.max(axis=1) / np.maximum(total, 1e-9))})

    return detected(text)

"""Repeated passages against a brute-force search over small made-up texts."""

import random
from collections import Counter

import pytest

from scarcity.llm.repeated_passages import RUN, _runs, merged, shared_prefix, without_repeats

LENGTH = 40


def expected(texts: list[str | None]) -> list[tuple[int, int, bytes]]:
    data = [(t or "").encode() for t in texts]
    windows = Counter(d[i : i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    rows = []
    for d in data:
        covered = [False] * len(d)
        for i in range(len(d) - LENGTH + 1):
            if windows[d[i : i + LENGTH]] > 1:
                covered[i : i + LENGTH] = [True] * LENGTH
        runs = sum(c and not (i and covered[i - 1]) for i, c in enumerate(covered))
        rows.append((sum(covered), runs, bytes(b for b, c in zip(d, covered, strict=True) if not c)))
    return rows


def made_up_texts() -> list[str | None]:
    r = random.Random(4)

    def words(n: int) -> str:
        return " ".join("".join(r.choice("aábcdé") for _ in range(r.randint(1, 7))) for _ in range(n))

    shared = [words(20) for _ in range(4)]
    texts: list[str | None] = [None, "", "short", "ab" * 60, "x" * 500, words(30)]
    for _ in range(70):  # a passage that many texts share, before and after different words
        texts.append(f"{words(r.randint(0, 6))} {shared[0]} {words(r.randint(0, 6))}")
    for _ in range(40):  # near copies
        near = shared[1] + " " + shared[2]
        at = r.randrange(len(near))
        texts.append(near[:at] + r.choice("xyz") + near[at + 1 :])
    return texts + [words(30) + shared[3] + words(5) + shared[3], texts[5], texts[5]]


def test_removes_exactly_what_repeats(spark):
    texts = made_up_texts()
    rows = [(i if i % 9 else None, t, "old") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    got = Counter(
        (r.text, r.n_removed, r.n_spans, (r.text or "").encode() if r.kept is None else bytes(r.kept))
        for r in without_repeats(docs, length=LENGTH).collect()
    )
    assert got == Counter((t, *e) for t, e in zip(texts, expected(texts), strict=True))


def test_a_long_text_makes_several_runs(spark):
    size = RUN + 10_000  # in one repeated letter, every place is an anchor
    texts = spark.createDataFrame([(1, 2, "x" * size, list(range(size)))], "key long, key2 long, text string, chosen array<int>")
    suffixes = [len(r["places"]) // 40 for r in _runs(texts, LENGTH, 1).select("places").collect()]
    assert suffixes == [RUN, size - LENGTH + 1 - RUN]


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("n_runs", [1, 2, 3, 7])
def test_merging_runs_sorts_and_knows_shared_prefixes(n_runs):
    r = random.Random(n_runs)
    strings = ["".join(r.choice("ab") for _ in range(r.randint(0, 9))).encode() for _ in range(200)]

    def run(own):
        before = b""
        for s in sorted(own):
            yield shared_prefix(before, s), s, None
            before = s

    got = [(known, s) for known, s, _ in merged([run(strings[i::n_runs]) for i in range(n_runs)])]
    assert [s for _, s in got] == sorted(strings)
    assert all(known == shared_prefix(a, b) for (_, a), (known, b) in zip(got, got[1:]))

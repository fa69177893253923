"""Phrases from the parsed dictionary against plain counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from scarcity.llm.collocations import (
    Mining,
    _Hashes,
    _Packing,
    chunks,
    collocations,
    contexts,
    frequent_beginnings,
    parse,
    with_prints,
)


def plain(rows, how):
    """The same phrases from nested loops over all texts."""
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            n[lang or "und"] += len(words)
            for size in range(1, how.longest + 1):
                f[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, counts in f.items():
        often = {p: a for p, a in counts.items() if a >= how.least and len(p) > 1}
        inner = [(p[i : i + k], a) for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)]
        gone = {p for p, a in inner if 100 * a >= how.absorbed_percent * often[p]}
        scored = []
        for p, a in often.items():
            if p not in gone:
                cuts = [(counts[p[:k]], counts[p[k:]], k) for k in range(1, len(p))]
                score, _, l, r = min((1000 * a * n[lang] // (l * r), k, l, r) for l, r, k in cuts)
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[: how.best], 1):
            found.append((lang, rank, p.decode(), -a, l, r, n[lang], -score))
    return sorted(found)


def made_up_rows():
    r = random.Random(3)
    words = ["New", "york", "CITY", "straße", "a.b", "x", "語", "of", "the"]
    text = lambda n: "".join(r.choice(words) + r.choice([" ", " ", " ", "\t", "  ", ", ", "\n", ".\n"]) for _ in range(n))
    rows = [(r.choice(["en", None, "und"]), text(r.randrange(60))) for _ in range(80)]
    rows += [("en", rows[0][1])] * 40  # copies
    # Null, empty and blank texts, punctuation only, and one long text of a single word.
    return rows + [("en", None), (None, ""), ("xx", " \n\t"), ("en", "..,"), ("en", "again " * 3000), ("en", text(5000))]


@pytest.mark.parametrize("how", [Mining(least=5), Mining(longest=3, least=8, absorbed_percent=60, best=7), Mining(longest=2, least=1)])
def test_phrases_match_plain_counting(spark, how):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, score int")
    found = collocations(docs, how)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, how)


def test_no_documents_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_equal_passages_fall_into_equal_chunks():
    r = random.Random(1)
    passage = " ".join(f"w{r.randrange(500)}" for _ in range(2000))
    one, other = (list(chunks(f"{start} {passage}".encode(), 4, _Hashes())) for start in ("a start", "quite another start"))
    assert len(one) > 20 and one[1:] == other[1:]
    assert sum(own for _, own in one) == 2002


def test_words_are_counted_while_texts_are_cut(spark):
    texts = spark.createDataFrame([("en", "One two, one")] * 3 + [("de", "two")], "lang string, text string")
    found = parse(texts, 4).where("own = 0").select("lang", "chunk", "copies").collect()
    assert sorted((r[0], bytes(r[1]), r[2]) for r in found) == [("de", b"two", 1), ("en", b"one", 6), ("en", b"two", 3)]


def test_each_place_is_told_once(spark):
    r = random.Random(5)
    text = " ".join(r.choice("abcdefgh") for _ in range(3000))  # made-up words, all pairs of them frequent
    dictionary = parse(spark.createDataFrame([("en", text)], "lang string, text string"), 4).cache()
    words = with_prints(dictionary.where("own = 0").selectExpr("lang", "chunk as phrase", "copies as f"))
    packing = _Packing(words.toPandas()["print"].to_numpy(), 5)
    rows = contexts(dictionary.where("own > 0"), packing).toPandas()
    assert rows["f"].sum() == 2999 and len(rows) <= 2999
    sizes = (np.array(packing.unpacked(rows)) > 0).sum(axis=0).tolist()
    assert sorted(sizes)[:4] == [2, 3, 4, 5]  # only the end of the text cuts contexts short


def test_phrases_that_span_batches_are_counted_whole(spark):
    packing = _Packing(np.array([10, 20, 30]), 3)
    places = [[1, 2, 0], [1, 2, 3], [1, 2, 3], [1, 3, 0], [2, 2, 2], [2, 2, 2]] * 120_000
    numbers = np.array(places + [[0, 0, 0]]).ravel()
    rows = pd.DataFrame(dict(zip(packing.columns, packing.packed(numbers, np.arange(0, len(numbers) - 3, 3)), strict=True)))
    found = frequent_beginnings(spark.createDataFrame(rows.assign(f=1)), packing, 130_000).collect()
    assert {tuple(r["prints"]): r["f"] for r in found} == {(10, 20): 360_000, (10, 20, 30): 240_000, (20, 20): 240_000, (20, 20, 20): 240_000}


@pytest.mark.parametrize("size, columns", [(10, 1), (100_000, 2), (3_000_000, 3)])
def test_packed_contexts_come_back(size, columns):
    packing = _Packing(np.arange(size), 5)
    numbers = np.array([size, 1, 2, size - 1, 3, 0, 4, 5, 0, 0, 0, 0, 0])
    packed = packing.packed(numbers, np.array([0, 2, 6]))
    assert len(packed) == columns
    rows = pd.DataFrame(dict(zip(packing.columns, packed, strict=True)))
    assert np.transpose(packing.unpacked(rows)).tolist() == [[size, 1, 2, size - 1, 3], [2, size - 1, 3, 0, 0], [4, 5, 0, 0, 0]]

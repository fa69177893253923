"""Word features, forward-backward and training samples of language identification."""

from itertools import product

import numpy as np

from scarcity.llm import language


def test_long_words_differ_by_their_middle():
    """Made-up compounds with equal beginnings and ends."""
    a, b = ("unter" * 8 + middle + "ungen" * 8 for middle in ("straße", "fläche"))
    found = language.Features.of([a, b, "", "!", a.capitalize() + "."])
    rows = [sorted(part) for part in np.split(found.numbers, found.starts[1:])]
    assert rows[0] != rows[1] and rows[0] == rows[4] and rows[2] == rows[3]
    # Every byte of the word, in some trigram.
    assert len(rows[0]) == len(f"^{a}$".encode()) - 2 + 7


def test_features_do_not_depend_on_the_other_words():
    words = ["a", "ab", "Haus", "語", "l'homme", "x" * 1000]
    together = language.Features.of(words)
    for word, part in zip(words, np.split(together.numbers, together.starts[1:])):
        assert (language.Features.of([word]).numbers == part).all()
    weights = np.random.default_rng(0).normal(size=(1 << language.FEATURE_BITS, 3))
    sums = [weights[part].sum(axis=0) for part in np.split(together.numbers, together.starts[1:])]
    assert np.allclose(together.scores(weights), sums)


def test_forward_backward_matches_all_label_paths():
    rng = np.random.default_rng(4)
    scores, steps = rng.random((4, 1, 3)) + 0.1, rng.random((3, 3)) + 0.1
    want = np.zeros((4, 3))
    for path in product(range(3), repeat=4):
        weight = np.prod([scores[t, 0, label] for t, label in enumerate(path)])
        weight *= np.prod([steps[i, j] for i, j in zip(path, path[1:])])
        for t, label in enumerate(path):
            want[t, label] += weight
    likely, _, _ = language.forward_backward(scores, steps)
    assert np.allclose(likely[:, 0], want / want.sum(axis=1, keepdims=True))


def test_a_repeated_text_counts_once_in_the_sample(spark, monkeypatch):
    texts = spark.range(30_000).selectExpr("'the same words again' as text", "'en' as lang")
    sampled = []
    monkeypatch.setattr(language, "fit", lambda found, how: sampled.append(found))
    for _ in range(3):
        language.train(texts.union(spark.createDataFrame([("noch ein text", "de")], texts.schema)), language.Training(10**6))
    assert [len(found) for found in sampled] == [2, 2, 2]

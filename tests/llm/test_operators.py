"""The operators on small made-up rows, odd ones included, against plain Python."""

import os
import random
import tracemalloc

import pytest
from pyspark.sql import functions as F

from scarcity.llm import (
    byte_bpe,
    language,
    near_duplicates,
    private_data,
    quality,
    secret_scan,
    source_mix,
    token_counts,
    vector_search,
)

# Made-up texts: null, empty, blank, repeated, with made-up personal data and a made-up secret.
WORDS = "one two three four five six seven eight nine ten eleven twelve"
TEXTS = [None, "", " \n ", WORDS, WORDS, WORDS + " more", "écrire à ann@mail.example or +1 (555) 555-0100", "token = 0123456789abcdef"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "a" if i % 2 else None, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, spans string").cache()


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_of_every_prefix(docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = vocabulary("word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    counted = token_counts.count_prefixes(token_counts.count_tokens(docs, path), path)
    for r in counted.withColumn("cut", token_counts.longest_prefix(F.col("prefix_tokens"), 3)).collect():
        text = (r["text"] or "").lower()
        want = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        assert r["prefix_tokens"] == want and r["n_tokens"] == want[-1]
        assert r["cut"] == max(i for i, n in enumerate(want) if n <= 3)


def test_a_long_word_needs_little_memory():
    tokenizers = pytest.importorskip("tokenizers")
    path = vocabulary("word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        tokenizer = token_counts.WordEndTokenizer(f.read())
    r = random.Random(1)
    words = ["".join(r.choice(letters) for _ in range(n)) for letters in ("acgt", "aeinst", "éa語") for n in (30, 99, 101, 250, 20_000)]
    library = tokenizers.Tokenizer.from_file(path)
    tracemalloc.start()
    counts = [tokenizer.count(w) for w in words]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts == [len(library.encode(w, add_special_tokens=False).ids) for w in words]
    assert peak < 100_000_000


def test_bpe_round_trip_in_chunks(docs):
    path = vocabulary("byte_bpe_50k.tiktoken")
    whole = {r["doc_id"]: bytes(r["token_ids"]) for r in byte_bpe.encode(docs, path).collect()}
    encoded = byte_bpe.encode(docs, path, chunk_chars=24, overlap_chars=10)
    for r in encoded.withColumn("back", byte_bpe.decode(F.col("token_ids"), path, encoded)).collect():
        assert bytes(r["token_ids"]) == whole[r["doc_id"]]
        assert bytes(r["back"]).decode() == (r["text"] or "")


def test_mix_meets_its_targets(spark):
    rows = [(i, " ".join("w" * (1 + i % 7)), s) for i, s in enumerate(["a"] * 300 + ["b"] * 60 + [None] * 40)]
    mixed = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    sources = mixed.groupBy("source").agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")
    )
    found = sources.collect()
    total = sum(1 + i % 7 for i in range(400))
    assert sum(r["target"] for r in found) == pytest.approx(1.5 * total)
    assert all(abs(r["taken"] - r["target"]) <= 7 and r["most"] <= 2 for r in found)


def test_near_duplicates_link_on_full_sets(docs):
    found = near_duplicates.near_duplicates(docs, near_duplicates.Similarity(shingle_words=2))
    rows = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found.collect()}
    assert rows[0] == (0, 0, True) and rows[1] == (0, 1, True)
    assert rows[3] == (11, 3, True) and rows[4] == (11, 3, False) and rows[5] == (12, 3, False)
    assert near_duplicates.without_near_duplicates(docs).count() == len(TEXTS) - 2


def test_personal_data(docs):
    rows = {r["doc_id"]: r[1] for r in docs.select("doc_id", private_data.listed(private_data.find(F.col("text"))["strict"])).collect()}
    assert rows[6] == "email:9:25,phone:29:46" and not any(v for k, v in rows.items() if k != 6)
    assert private_data._redacted(TEXTS[6]) == "écrire à [EMAIL] or [PHONE]"


def test_disguised_addresses_in_any_case(spark):
    # Made-up address.
    texts = ["write to ann.smith (at) mail (dot) com today", "WRITE TO ANN.SMITH (AT) MAIL (DOT) COM TODAY"]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(
        private_data.listed(private_data.find(F.col("text"))["spans"]), private_data.redact(F.col("text"))
    )
    assert [tuple(r) for r in found.collect()] == [("email:9:38", "write to [EMAIL] today"), ("email:9:38", "WRITE TO [EMAIL] TODAY")]


def test_secrets(docs):
    rows = {r["doc_id"]: r[1] for r in secret_scan.find_secrets(docs).select("doc_id", secret_scan.listed(F.col("spans"))).collect()}
    assert rows[7] == "assign:0:24" and not any(v for k, v in rows.items() if k != 7)


def test_quality_rules_remove_lines_of_many_documents(spark):
    rows = [(i, f"Home About Contact\n{WORDS} {i}", "host") for i in range(30)] + [(99, "Home About Contact\n" * 4, "host"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = {r["doc_id"]: r for r in quality.judge(docs).collect()}
    assert judged[0]["kept"] and not judged[99]["kept"] and judged[99]["n_dup_lines"] == 3 and not judged[None]["kept"]
    assert {r["text"] for r in quality.clean(docs).collect()} == {f"{WORDS} {i}" for i in range(30)}


def test_one_copy_of_a_copied_text_stays(spark):
    copied = "one two three four five six\nseven eight nine ten eleven twelve"
    rows = [(i, copied, "host") for i in range(30)] + [(30 + i, f"{WORDS} {i}", "host") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    cleaned = quality.clean(docs)
    assert cleaned.where(F.col("text") == copied).count() == 30
    left = near_duplicates.without_near_duplicates(cleaned.where("doc_id < 30"))
    assert [(r["doc_id"], r["text"]) for r in left.collect()] == [(0, copied)]


def test_long_lines_of_different_texts_are_boilerplate(spark):
    notice = " ".join(f"notice{k}" for k in range(25))
    pages = [" ".join(f"w{i}x{k}" for k in range(30)) for i in range(20)]
    passage = [f"p{k}" for k in range(60)]
    near = ["\n".join([" ".join(passage), " ".join([*passage[:30], f"changed{i}", *passage[30:]])]) for i in range(20)]
    texts = [f"{notice}\n{page}" for page in pages] + [notice] + near
    docs = spark.createDataFrame([(i, t, "host") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    rules = quality.Rules(max_repeat_percent=100)
    assert {r["text"] for r in quality.clean(docs, rules).collect()} == {*pages, *near}


def test_nearest_vectors(spark):
    rows = [(i, [float(i % 5), float(i % 3)]) for i in range(40)] + [(40, None), (41, [float("nan"), 1.0]), (42, [None, 1.0])]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>").withColumn("vector", vector_search.scaled(F.col("vector"), 1))
    found = vector_search.top_k(vectors, F.col("id") % 10 == 0, k=3).collect()
    for q in (0, 10, 20, 30):
        scores = sorted((-sum(a * b for a, b in zip(rows[q][1], v)), i) for i, v in rows[:40] if i != q)[:3]
        assert [(-r["score"], r["id"]) for r in sorted(found) if r["query_id"] == q] == scores
    assert {r["query_id"] for r in found} == {0, 10, 20, 30}


def test_languages_of_made_up_words(spark):
    rows = [(f"the thing with {i} words and that", "en") for i in range(40)] + [(f"der Satz mit {i} und nicht das", "de") for i in range(40)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    texts = spark.createDataFrame([("that thing and words",), ("und der Satz",), (None,), ("12 !",)], "text string")
    found = [r[0] for r in texts.select(language.detect(F.col("text"), model)["language"]).collect()]
    assert found == ["en", "de", "und", "und"]


@pytest.mark.parametrize("use", [quality.clean, near_duplicates.near_duplicates, secret_scan.find_secrets, source_mix.mix_sources])
def test_empty_tables(spark, use):
    assert use(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0



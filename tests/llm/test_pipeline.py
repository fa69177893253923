"""Every stage of the corpus pipeline on made-up rows, odd ones included."""

import pytest

import corpus_pipeline

# Columns named like results of the operators must come through unharmed.
COLUMNS = "doc_id long, text string, source string, lang string, n_chars long, size string, kept string, key string"


@pytest.fixture()
def table(spark):
    def made(rows):
        full = [(i, text, source, "en", len(text or ""), "size", "kept", "key") for i, text, source in rows]
        return spark.createDataFrame(full, COLUMNS)

    return made


def page(name, n=40):
    return " ".join(f"{name}{k}" for k in range(n))


def result(docs, stage, *columns):
    found = dict(corpus_pipeline.STAGES)[stage](docs.sparkSession, docs, "")
    if stage != "token ids":
        assert found.columns == docs.columns
    assert {(r["size"], r["kept"], r["key"]) for r in found.collect()} <= {("size", "kept", "key")}
    return sorted(tuple(r) for r in found.select(*columns).collect())


def test_quality_rules_keep_clean_documents(table):
    clean, repetitive = page("a"), "again and again the same " * 20
    docs = table([(1, clean, "x"), (1, clean, "x"), (2, repetitive, "x"), (3, None, None), (4, "", "x"), (5, "too short", "x"), (6, page("b", 30_000), None)])
    assert result(docs, "quality rules", "doc_id", "n_chars") == [(1, len(clean)), (1, len(clean)), (6, len(page("b", 30_000)))]


def test_one_document_of_each_group_stays(table):
    near = page("a").replace("a39", "other")
    docs = table([(5, page("a"), "x"), (2, near, "y"), (9, page("a"), None), (3, page("b"), "x"), (4, None, "x"), (6, "", "x"), (7, None, "x")])
    assert result(docs, "near duplicates", "doc_id") == [(2,), (3,), (4,), (6,), (7,)]


def test_personal_data_is_replaced(table):
    docs = table([(1, "mail ann@mail.example now", "x"), (2, None, "x"), (3, "", "x"), (4, page("a"), "x")])
    found = dict(result(docs, "personal data", "doc_id", "text"))
    assert found == {1: "mail [EMAIL] now", 2: None, 3: "", 4: page("a")}


def test_sources_are_mixed(table):
    docs = table([(i, page(f"p{i}x", 10), ["a", "b", None][i % 3]) for i in range(300)] + [(300, None, "a"), (301, "", None)])
    found = [i % 3 for i, in result(docs, "source mixing", "doc_id") if i < 300]
    # 4500 words by weights 3, 1 and 2, of which no source gives more than 2000.
    assert abs(found.count(0) - 200) <= 1
    assert abs(found.count(1) - 250 / 3) <= 1 and abs(found.count(2) - 500 / 3) <= 1


def test_texts_become_token_ids(table):
    docs = table([(1, "one two", "x"), (1, "one two", "x"), (2, None, "x"), (3, "", "x")])
    found = result(docs, "token ids", "doc_id", "token_ids")
    assert found[0] == found[1] and len(found[0][1]) == 8 and not found[2][1] and not found[3][1]
    assert "text" not in corpus_pipeline.token_ids(docs.sparkSession, docs, "").columns


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_empty_tables(table, stage):
    assert result(table([]), stage, "doc_id") == []

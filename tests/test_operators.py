"""Generic operators against direct Spark formulations on made-up rows."""

import collections

from pyspark.sql import functions as F

from scarcity.operators import distinct_counts, keep_first, rows_of_top_groups, smallest_spelling


def test_distinct_counts_match_count_distinct(spark):
    # A hot group ("h") with many repeated rows, nulls, and a group whose values
    # are all null.
    rows = [("h", f"p{i % 7}", f"q{i % 3}" if i % 4 else None, i % 2 == 0, "H" if i % 5 else "h") for i in range(3000)]
    rows += [("a", None, None, True, "A"), ("b", "p1", "q1", False, "b"), ("b", "p1", None, True, "B")]
    df = spark.createDataFrame(rows, "k string, p string, q string, cur boolean, name string")
    got = distinct_counts(
        df,
        ["k"],
        {"ps": ("p", None), "qs": ("q", None), "cur_ps": ("p", F.col("cur")), "cur_qs": ("q", F.col("cur"))},
        {"name": "name"},
    )
    want = df.groupBy("k").agg(
        F.count_distinct("p").alias("ps"),
        F.count_distinct("q").alias("qs"),
        F.count_distinct(F.when(F.col("cur"), F.col("p"))).alias("cur_ps"),
        F.count_distinct(F.when(F.col("cur"), F.col("q"))).alias("cur_qs"),
        F.min("name").alias("name"),
    )
    cols = ["k", "ps", "qs", "cur_ps", "cur_qs", "name"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_distinct_counts_without_conditions(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "x"), ("a", "y"), ("b", None)], "k string, v string")
    got = {r["k"]: r["n"] for r in distinct_counts(df, ["k"], {"n": ("v", None)}).collect()}
    assert got == {"a": 2}


def test_keep_first_prefers_non_null_order_values(spark):
    df = spark.createDataFrame(
        [("k", None, "z"), ("k", "2020", "b"), ("k", "2020", "a"), ("m", None, "x"), (None, "1999", "n")],
        "key string, start string, other string",
    )
    got = sorted(map(tuple, keep_first(df, "key", ["start"]).collect()))
    assert got == [("k", "2020", "a"), ("m", None, "x")]


def test_smallest_spelling_and_top_groups(spark):
    df = spark.createDataFrame([("acme", "Acme"), ("acme", "ACME"), ("b", "b"), ("b", "b"), ("c", None)], "k string, s string")
    got = dict(map(tuple, df.groupBy("k").agg(smallest_spelling("s")).collect()))
    assert got == {"acme": "ACME", "b": "b", "c": None}
    top = rows_of_top_groups(df, F.col("k"), k=1)
    assert collections.Counter(r["k"] for r in top.collect()) == {"acme": 2}


def test_value_counts_and_preview(spark):
    from scarcity.plans.profile import preview, value_counts

    df = spark.createDataFrame([("a",), ("b",), ("a",), (None,), ("c",), ("b",)], "v string")
    assert [tuple(r) for r in value_counts(df, "v").collect()] == [("a", 2), ("b", 2), ("c", 1)]
    assert [tuple(r) for r in value_counts(df, "v", n=1).collect()] == [("a", 2)]
    E = spark.createDataFrame(
        [(p, "g", "c", "s", None, None, None, None) for p in ["02", None, "01"]],
        "package_ndc string, shortage_generic_name string, company_name string, status string, "
        "therapeutic_category string, initial_posting_date string, update_date string, shortage_dosage_form string",
    )
    assert [r["package_ndc"] for r in preview(E, n=2).collect()] == [None, "01"]

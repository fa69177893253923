"""Row numbering: ids are exactly 1..N along the order, whatever the
partitioning, including a hot group of identical rows."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from scarcity.operators import number_rows


def _check(df, order, partitions):
    numbered = number_rows(df, order, "id", partitions)
    got = numbered.collect()
    assert sorted(r["id"] for r in got) == list(range(1, df.count() + 1))
    keys = [tuple(r[c] for c in order) for r in sorted(got, key=lambda r: r["id"])]
    nulls_first = [tuple((v is not None, v or "") for v in k) for k in keys]
    assert nulls_first == sorted(nulls_first)
    return numbered


def test_hot_group_of_copies_is_numbered_exactly(spark):
    rows = [("a", "x")] * 3000 + [(None, "y")] * 50 + [("b", None)] * 10 + [("c", "z")]
    df = spark.createDataFrame(rows, "k string, v string").repartition(7)
    _check(df, ["k", "v"], 16)


def test_matches_a_global_row_number(spark):
    rows = [(f"k{i % 13}", None if i % 5 == 0 else f"v{i % 7}") for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v string")
    numbered = number_rows(df, ["k", "v"], "id", 5)
    reference = df.withColumn(
        "id", F.row_number().over(Window.orderBy(F.col("k").asc_nulls_first(), F.col("v").asc_nulls_first()))
    )
    def key(r):
        return (r["id"], r["k"], r["v"])

    assert sorted(map(key, numbered.collect())) == sorted(map(key, reference.collect()))


def test_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    assert number_rows(df, ["k"], "id", 4).count() == 0


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", "B", None]), st.sampled_from(["1", "2", None])), max_size=40),
    st.integers(min_value=1, max_value=6),
)
def test_any_input_and_partitioning(spark, rows, partitions):
    df = spark.createDataFrame(rows, "k string, v string")
    _check(df, ["k", "v"], partitions)

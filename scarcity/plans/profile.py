"""Exploratory profiles of the raw and enriched tables: frequencies, shapes,
null shares, duration statistics and previews."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scarcity.functions import DURATION_FORMATS, duration_days, fold_case, parse_date
from scarcity.operators import smallest_spelling, rows_of_top_groups, top_k
from scarcity.plans.reports import notice_order


def notice_value_counts(wide_notices: DataFrame, k: int = 10) -> DataFrame:
    """Frequencies of every status, and the ``k`` commonest therapeutic
    categories, companies and dosage forms. Every column is counted on its own,
    by a scan that reads only this column."""

    def counts(name: str, value: Column) -> DataFrame:
        found = wide_notices.select(value.alias("value")).where(F.col("value").isNotNull())
        return found.groupBy("value").agg(F.count(F.lit(1)).alias("value_count")).select(
            F.lit(name).alias("column_name"), "value", "value_count"
        )

    # Every status value is kept; the other columns keep their k commonest
    # values, each through a per-partition top-k and a merge, so no task ever
    # holds all distinct values of a column.
    order = [F.col("value_count").desc(), F.col("value").asc()]
    out = counts("status", F.col("status"))
    for name, value in {
        "therapeutic_category": F.array_join("therapeutic_category", ";"),
        "company_name": F.col("company_name"),
        "dosage_form": F.col("dosage_form"),
    }.items():
        out = out.unionByName(top_k(counts(name, value), k, order))
    return out


def value_counts(df: DataFrame, column: str, n: int | None = None) -> DataFrame:
    """``(value, count)`` of a column, nulls left out, commonest first."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).count()
    order = [F.col("count").desc(), F.col("value").asc()]
    return top_k(counts, n, order) if n is not None else counts.orderBy(*order)


def packages_per_product(packages: DataFrame, n: int = 5) -> DataFrame:
    """Products with the most package entries."""
    counts = packages.groupBy("product_ndc").agg(F.count(F.lit(1)).alias("package_count"))
    return top_k(counts, n, [F.col("package_count").desc(), F.col("product_ndc").asc_nulls_first()])


def null_profile(df: DataFrame) -> DataFrame:
    """Share of null values in every column, in one aggregation."""
    shares = [
        F.avg(F.col(f"`{c}`").isNull().cast("int")).alias(f"_n{i}") for i, c in enumerate(df.columns)
    ]
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_fraction"))
            for i, c in enumerate(df.columns)
        ]
    )
    return df.agg(*shares).select(F.inline(pairs))


def table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count, column count and column names of each table."""
    parts = []
    for name, t in tables.items():
        parts.append(
            t.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(len(t.columns)).cast("int").alias("column_count"),
                F.array(*[F.lit(c) for c in t.columns]).cast(T.ArrayType(T.StringType())).alias(
                    "column_names"
                ),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _durations(E: DataFrame) -> DataFrame:
    return E.select(
        "*",
        duration_days("initial_posting_date", "update_date", DURATION_FORMATS).alias("_duration"),
    )


def _duration_aggregates(d: str = "_duration") -> list:
    """Count, mean, sample deviation, min, interpolated quartiles and max of
    whole-day durations. The mean and deviation come from exact integer sums,
    so they do not depend on the order rows arrive in."""
    x = F.col(d).cast("long")
    n = F.count(x)
    s = F.sum(x)
    ss = F.sum((x * x).cast("decimal(38,0)"))  # placeholder dates in a far year soon pass 64 bits
    var_num = (n.cast("decimal(38,0)") * ss - s.cast("decimal(38,0)") * s.cast("decimal(38,0)"))
    var = var_num.cast("double") / (n.cast("double") * (n - 1).cast("double"))
    return [
        n.alias("count"),
        (s.cast("double") / n.cast("double")).alias("mean"),
        F.when(n >= 2, F.sqrt(var)).alias("std"),
        F.min(x).cast("double").alias("min"),
        F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
        F.max(x).cast("double").alias("max"),
    ]


def duration_stats(staged_notices: DataFrame) -> DataFrame:
    """Summary of posting-to-update durations over all notices. E holds one row
    per notice with the notice's dates unchanged, so the staged notices give
    the same result without the catalogue join."""
    out = _durations(staged_notices).agg(*_duration_aggregates())
    return out.select(
        "count", "mean", "std", "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
        "max",
    )


def product_type_duration_stats(E: DataFrame) -> DataFrame:
    """Duration statistics per product type, all statuses."""
    rows = _durations(E.where(F.col("product_type").isNotNull()))
    out = rows.groupBy("product_type").agg(*_duration_aggregates())
    return out.select(
        "product_type", "count", "mean", "std", "min", F.col("_q")[1].alias("p50"), "max"
    )


def approx_duration_quantiles(staged_notices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate duration quantiles (rank error at most 1/accuracy of the
    count) with an exact count: a mergeable sketch instead of a sort."""
    d = _durations(staged_notices).select(F.col("_duration").cast("long").alias("d"))
    qs = [0.25, 0.5, 0.75, 0.9, 0.99]
    out = d.agg(
        F.count("d").alias("count"),
        F.percentile_approx("d", F.array(*[F.lit(q) for q in qs]), accuracy).alias("_q"),
    )
    names = ["p25", "p50", "p75", "p90", "p99"]
    return out.select("count", *[F.col("_q")[i].cast("long").alias(nm) for i, nm in enumerate(names)])


def normalize_notice_dates(E: DataFrame) -> DataFrame:
    """Per notice: both date texts, their parsed dates and the days between."""
    posted = parse_date("initial_posting_date", DURATION_FORMATS)
    updated = parse_date("update_date", DURATION_FORMATS)
    return E.select(
        "shortage_id",
        "initial_posting_date",
        "update_date",
        posted.alias("posted_on"),
        updated.alias("updated_on"),
        F.datediff(updated, posted).alias("duration_days"),
    )


def company_name_variants(notices: DataFrame) -> DataFrame:
    """Company names spelled several ways that differ only in letter case."""
    grouped = notices.where(F.col("company_name").isNotNull()).groupBy(
        fold_case("company_name").alias("company_key")
    )
    out = grouped.agg(
        F.array_sort(F.collect_set("company_name")).alias("spellings"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return out.where(F.size("spellings") >= 2)


def first_enriched_rows(E: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` notices with the smallest shortage ids.

    Ids run 1..N along the notice order, so the first ``n`` rows in that order
    carry ids 1..n: an unnumbered E is ranked with a top-n, and only those
    ``n`` rows are numbered."""
    cols = [
        "package_ndc", "shortage_generic_name", "company_name", "status",
        "product_ndc", "manufacturer", "brand_name",
    ]
    if "shortage_id" in E.columns:
        return top_k(E, n, [F.col("shortage_id").asc()]).select("shortage_id", *cols)
    first = top_k(E, n, notice_order())
    rank = F.row_number().over(Window.orderBy(*notice_order())).cast("long")
    return first.select(rank.alias("shortage_id"), *cols)


def rows_of_top_companies(E: DataFrame, k: int = 10) -> DataFrame:
    """Enriched rows of the ``k`` companies with the most notices."""
    rows = rows_of_top_groups(E, fold_case("company_name"), k)
    return rows.select(
        "shortage_id", "package_ndc", "shortage_generic_name", "company_name", "status",
        "product_ndc", "manufacturer",
    )


def status_crosstab(E: DataFrame, k: int = 10) -> DataFrame:
    """Long form of the company-by-status count table for the ``k`` companies
    with the most notices; status values with no rows count 0."""
    keyed = E.select(
        fold_case("company_name").alias("_company_key"),
        "company_name",
        fold_case("status").alias("_status_key"),
        "status",
    )
    companies = (
        keyed.where(F.col("_company_key").isNotNull())
        .groupBy("_company_key")
        .agg(F.count(F.lit(1)).alias("_rows"), smallest_spelling("company_name").alias("company_name"))
    )
    top = F.broadcast(
        top_k(companies, k, [F.col("_rows").desc(), F.col("_company_key").asc()]).select(
            "_company_key", "company_name"
        )
    )
    statuses = (
        keyed.where(F.col("_status_key").isNotNull())
        .groupBy("_status_key")
        .agg(smallest_spelling("status").alias("status"))
    )
    counts = (
        keyed.where(F.col("_status_key").isNotNull())
        .join(top.select("_company_key"), "_company_key", "left_semi")
        .groupBy("_company_key", "_status_key")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    # ``top`` holds at most k rows: it is attached to every status value as one
    # array of k entries and exploded, giving the k-by-statuses grid of pairs.
    top_list = top.agg(F.collect_list(F.struct("_company_key", "company_name")))
    grid = statuses.select("*", F.inline(top_list.scalar()))
    return grid.join(counts, ["_company_key", "_status_key"], "left").select(
        "company_name", "status", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")
    )


def approx_manufacturer_exposure(E: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per company exposure with HyperLogLog distinct counts for very large
    notice volumes; companies are exact. With a relative standard deviation of
    2%, a count is within 5% (2.5 deviations) for about 99% of companies, and
    each sketch needs about 3 KB, a quarter of what 1% would need."""
    current_pkg = F.when(F.lower("status") == "current", F.col("package_ndc"))
    return (
        E.where(F.col("company_name").isNotNull())
        .groupBy(fold_case("company_name").alias("_k"))
        .agg(
            smallest_spelling("company_name").alias("company_name"),
            F.approx_count_distinct("package_ndc", rsd).alias("affected_packages"),
            F.approx_count_distinct("product_ndc", rsd).alias("affected_products"),
            F.approx_count_distinct(current_pkg, rsd).alias("current_shortage_packages"),
        )
        .drop("_k")
    )


def preview(E: DataFrame, n: int = 5) -> DataFrame:
    """First rows of a table along the notice order."""
    return top_k(E, n, notice_order())

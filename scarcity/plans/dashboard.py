"""Every figure of the dashboard from one reading of the stored enriched table.

The notices are first reduced to cells: one row per company spelling, package and whether
the notice is current and has a posting date, with the number of notices and their ages. A
package repeated on thousands of notices is then one cell. All datasets are computed
from the cells, so they describe the same table, and they are published with one commit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scarcity.functions import (
    COMPACT,
    classify_brand,
    classify_package,
    classify_route,
    days_active,
    fold_case,
    is_current,
    percent,
    rounded_ratio,
)
from scarcity.functions.classify import BRANDED, GENERIC
from scarcity.operators import smallest_spelling, top_k
from scarcity.plans import refresh, reports
from scarcity.sources.csv_staging import write_csv
from scarcity.sources.store import SnapshotStore, new_snapshot_id

DASHBOARD = "dashboard"


def cells(E: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Notices of E reduced to what the dashboard tells apart."""
    age = days_active("initial_posting_date", as_of, COMPACT)
    return E.withColumn("age", age).groupBy(
        F.coalesce(is_current("status"), F.lit(False)).alias("current"),
        F.col("initial_posting_date").isNotNull().alias("posted"),
        "company_name",
        "package_ndc",
        "product_ndc",
        "product_type",
        "marketing_category",
        classify_brand("brand_name").alias("drug_type"),
        F.when(F.col("package_description").isNotNull(), classify_package("package_description")).alias("package_type"),
        F.when(F.col("route").isNotNull(), classify_route("route")).alias("administration_route"),
    ).agg(F.count("*").alias("n"), F.sum("age").alias("age_sum"), F.count("age").alias("age_n"), F.max("age").alias("age_max"))


def datasets(found: DataFrame, n: int = 15) -> dict[str, tuple[str | None, DataFrame]]:
    """The label column and the rows of each dataset, from the cells."""
    notices = F.coalesce(F.sum("n"), F.lit(0))
    companies = F.count_distinct(fold_case("company_name"))
    products = F.count_distinct("product_ndc")
    mean_age = rounded_ratio(F.sum("age_sum"), F.sum("age_n"))
    now = found.where("current")
    posted = now.where("posted")

    def by(rows: DataFrame, label: str, **measures: Column) -> tuple[str, DataFrame]:
        grouped = rows.where(F.col(label).isNotNull()).groupBy(label)
        return label, grouped.agg(*[measure.alias(name) for name, measure in measures.items()])

    def shares(totals: DataFrame, label: str, names: list[str], counts: list[Column], name: str) -> DataFrame:
        pairs = [F.struct(F.lit(text).alias(label), count.alias(name)) for text, count in zip(names, counts, strict=True)]
        return totals.select(F.inline(F.array(*pairs)), "t")

    def where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    named = now.where("company_name IS NOT NULL").groupBy(fold_case("company_name").alias("key")).agg(
        smallest_spelling("company_name").alias("company_name"),
        F.count_distinct("package_ndc").alias("current_affected_packages"),
        products.alias("current_affected_products"),
    )
    top = top_k(named.drop("key"), n, [F.desc("current_affected_packages"), F.col("company_name")])
    branded = now.agg(where(F.col("drug_type") == BRANDED).alias("b"), notices.alias("t"))
    brand = shares(branded, "drug_type", [BRANDED, GENERIC], [F.col("b"), F.col("t") - F.col("b")], "shortage_count")
    share = F.coalesce(rounded_ratio(F.col("shortage_count") * 100, F.col("t"), 1), F.lit(0.0))
    matched = found.agg(where(F.col("product_ndc").isNotNull()).alias("m"), notices.alias("t"))
    rates = shares(matched, "metric", list(reports.MATCH_METRICS), [F.col("t"), F.col("m"), F.col("t") - F.col("m")], "count")
    overview = found.agg(
        notices.alias("total_shortages"),
        companies.alias("affected_manufacturers"),
        products.alias("affected_products"),
        where(F.col("current")).alias("current_shortages"),
    )
    return {
        "shortage_overview": (None, overview),
        "top_manufacturers": ("company_name", top),
        "brand_vs_generic": by(
            posted, "drug_type", shortage_count=notices, manufacturers_affected=companies, avg_days_in_shortage=mean_age
        ),
        "brand_share": ("drug_type", brand.withColumn("share_pct", share).drop("t")),
        "product_type_duration": by(
            posted,
            "product_type",
            current_shortages=notices,
            manufacturers=companies,
            avg_days_active=mean_age,
            longest_active_days=F.max("age_max"),
        ),
        "product_type_counts": by(now, "product_type", shortage_count=notices, manufacturers=companies),
        "package_type_breakdown": by(now, "package_type", shortage_count=notices, manufacturers=companies),
        "route_breakdown": by(now, "administration_route", shortage_count=notices, products_affected=products),
        "marketing_category_breakdown": by(
            now, "marketing_category", shortage_count=notices, manufacturers=companies, products=products
        ),
        "match_rate": ("metric", rates.withColumn("percentage", percent(F.col("count"), F.col("t"), 2)).drop("t")),
    }


def figures(found: DataFrame, n: int = 15) -> DataFrame:
    """All datasets in one table of ``dataset``, ``label``, ``measure`` and ``value``."""
    parts = None
    for name, (label, rows) in datasets(found, n).items():
        text = F.lit("all") if label is None else F.col(label)
        measures = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in rows.columns if c != label]
        part = rows.select(F.lit(name).alias("dataset"), text.alias("label"), F.inline(F.array(*measures)))
        parts = part if parts is None else parts.union(part)
    return parts


def publish_dashboard(store: SnapshotStore, as_of: dt.date | str | None = None, detail_rows: int = 50) -> DataFrame:
    """Publish all datasets from the stored enriched table together, with the longest active shortages as
    CSV files beside them, and return the figures. A run that stops leaves the figures
    published before."""
    E, sid, read = refresh.stored_enriched(store), new_snapshot_id(), store.spark.read
    reduced = cells(E, as_of)
    reduced = read.schema(reduced.schema).parquet(store.write(sid, "cells", reduced))
    store.write(sid, "figures", figures(reduced))
    write_csv(reports.shortage_detail(E, as_of, detail_rows), store.table_path(sid, "shortage_detail_csv"))
    store.commit(sid, DASHBOARD, ["cells", "figures", "shortage_detail_csv"])
    return store.read(DASHBOARD, "figures")


def stored_report(store: SnapshotStore, name: str, **options) -> DataFrame:
    """A report of :mod:`scarcity.plans.reports` on the stored enriched table, by its name."""
    return getattr(reports, name)(refresh.stored_enriched(store), **options)

"""Enrich shortage notices with their package and product.

The catalogue side is resolved first: packages reduced to one entry per
``package_ndc`` are joined to products reduced to one row per ``product_ndc``.
Each notice then needs a single left join to that catalogue, so the notice
table, by far the largest, is shuffled once (or not at all when Spark's
adaptive planner finds the catalogue small enough to broadcast).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scarcity.operators import keep_first
from scarcity.plans.staging import explode_packaging, flatten_notices, flatten_products

NOTICE_RENAMES = {
    "generic_name": "shortage_generic_name",
    "dosage_form": "shortage_dosage_form",
}

ENRICHED_COLUMNS = [
    "package_ndc",
    "shortage_generic_name",
    "company_name",
    "status",
    "therapeutic_category",
    "initial_posting_date",
    "update_date",
    "shortage_dosage_form",
    "reason",
    "product_ndc",
    "package_description",
    "package_marketing_start_date",
    "ndc_generic_name",
    "manufacturer",
    "brand_name",
    "finished",
    "marketing_category",
    "ndc_dosage_form",
    "route",
    "product_type",
    "application_number",
]


def unique_packages(packages: DataFrame) -> DataFrame:
    """One package entry per ``package_ndc``: the smallest by
    (product_ndc, description, marketing_start_date), nulls last."""
    return keep_first(
        packages.select("package_ndc", "product_ndc", "description", "marketing_start_date"),
        "package_ndc",
        ["product_ndc", "description", "marketing_start_date"],
    )


def unique_products(products: DataFrame, order: Sequence[str] = ("marketing_start_date",)) -> DataFrame:
    """One product row per ``product_ndc``: the earliest marketing start, nulls
    last (remaining columns break exact ties)."""
    return keep_first(products, "product_ndc", order)


def catalogue(
    products: DataFrame,
    packages: DataFrame,
    with_products: bool = True,
    product_order: Sequence[str] = ("marketing_start_date",),
) -> DataFrame:
    """One row per package code carrying the package and product columns under
    their enriched names. ``with_products=False`` skips the product join for
    plans that only need ``product_ndc`` and the package columns."""
    pk = unique_packages(packages).select(
        "package_ndc",
        "product_ndc",
        F.col("description").alias("package_description"),
        F.col("marketing_start_date").alias("package_marketing_start_date"),
    )
    if not with_products:
        return pk
    pr = unique_products(products, product_order).select(
        "product_ndc",
        F.col("generic_name").alias("ndc_generic_name"),
        F.col("labeler_name").alias("manufacturer"),
        "brand_name",
        "finished",
        "marketing_category",
        F.col("dosage_form").alias("ndc_dosage_form"),
        "route",
        "product_type",
        "application_number",
    )
    return pk.join(pr, "product_ndc", "left")


def enrich(staged_notices: DataFrame, catalogue_df: DataFrame) -> DataFrame:
    """Left-join staged notices (numbered or not) to the catalogue on
    ``package_ndc``: one output row per notice, unmatched ones with null
    package and product columns.

    The catalogue holds one row per key, so the join never multiplies
    notices. Only the join key is needed from the notice side, which keeps
    column pruning intact for every report built on E. A hot package code or
    the null code (which never matches) is a skewed partition of the notice
    side; adaptive execution splits such partitions of a left outer join, and
    a catalogue small enough to broadcast avoids the shuffle altogether."""
    notices = staged_notices
    for old, new in NOTICE_RENAMES.items():
        notices = notices.withColumnRenamed(old, new)
    joined = notices.join(catalogue_df, "package_ndc", "left")
    head = ["shortage_id"] if "shortage_id" in joined.columns else []
    tail = [c for c in joined.columns if c not in ENRICHED_COLUMNS and c != "shortage_id"]
    return joined.select(*head, *[c for c in ENRICHED_COLUMNS if c in joined.columns], *tail)


def enriched_from_raw(
    notices: DataFrame, products: DataFrame, with_products: bool = True, staged: DataFrame | None = None
) -> DataFrame:
    """E from the raw tables. Pass ``staged`` (numbered notices) to carry
    ``shortage_id``; without it no numbering is paid for."""
    packages = explode_packaging(products)
    cat = catalogue(flatten_products(products), packages, with_products)
    return enrich(staged if staged is not None else flatten_notices(notices), cat)


def enriched_combinations(
    notices: DataFrame,
    products: DataFrame,
    columns: Sequence[str],
    with_products: bool = False,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """E for reports that count distinct values: one row per combination of the staged notice
    ``columns`` instead of one per notice, with ``measures`` aggregated over its notices.

    Notices repeat the same package, company and status over and over. Combining them before the
    catalogue join means that neither the join nor the reports handle a hot package row by row."""
    staged = flatten_notices(notices)
    combined = staged.groupBy(*columns).agg(*measures) if measures else staged.select(*columns).distinct()
    return enrich(combined, catalogue(flatten_products(products), explode_packaging(products), with_products))


def join_packaging(notices_wide_df: DataFrame, packages: DataFrame) -> DataFrame:
    """Exploratory join of wide notices to every package entry with the same
    code (no reduction, so repeated entries repeat the notice); a null code
    never matches."""
    right = packages.select(
        "package_ndc", "product_ndc", "description", "marketing_start_date"
    ).where(F.col("package_ndc").isNotNull())
    return notices_wide_df.join(right, "package_ndc", "left").select(
        *notices_wide_df.columns, "product_ndc", "description", "marketing_start_date"
    )


def unmatched_shortages(notices: DataFrame, packages: DataFrame) -> DataFrame:
    """Notices whose package code resolves to no catalogue product."""
    resolvable = packages.where(
        F.col("package_ndc").isNotNull() & F.col("product_ndc").isNotNull()
    ).select("package_ndc").distinct()
    return notices.join(resolvable, "package_ndc", "left_anti").select(
        "package_ndc", "generic_name", "company_name"
    )

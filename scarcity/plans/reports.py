"""Shortage reports over the enriched table E (one row per notice, see
:mod:`scarcity.plans.enrich`). Company and drug names group case-insensitively
and show their smallest spelling; "current" means a lower-cased status of
exactly ``current``.

Reports that break ties "by shortage id" order on the notice columns instead:
shortage ids run along exactly those columns and rows that tie on all of them
are identical, so no numbering is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scarcity.functions import (
    COMPACT,
    ISO_THEN_COMPACT,
    classify_brand,
    classify_package,
    classify_route,
    days_active,
    fold_case,
    is_current,
    percent,
    rounded_mean,
    rounded_ratio,
)
from scarcity.operators import distinct_counts, smallest_spelling, tagged_values, top_k
from scarcity.sources.store import PARTITION_SUFFIX

# Columns of E along which shortage ids are numbered.
E_ORDER = [
    "package_ndc",
    "shortage_generic_name",
    "company_name",
    "status",
    "therapeutic_category",
    "initial_posting_date",
    "update_date",
    "shortage_dosage_form",
]


def notice_order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in E_ORDER]


def distinct_count(col: Column | str) -> Column:
    return F.count_distinct(F.col(col) if isinstance(col, str) else col)


def companies_affected() -> Column:
    """Distinct lower-cased, non-null company names."""
    return F.count_distinct(fold_case("company_name"))


#: The stored enriched table is partitioned by this column, so reports on current notices skip the files of all others.
CURRENT_PARTITION = f"current{PARTITION_SUFFIX}"


def current_rows(E: DataFrame) -> DataFrame:
    if CURRENT_PARTITION in E.columns:
        return E.where(CURRENT_PARTITION).drop(CURRENT_PARTITION)
    return E.where(is_current("status"))


def filter_status(E: DataFrame, only_current: bool = True) -> DataFrame:
    """Current notices, or all of them when ``only_current`` is off."""
    return current_rows(E) if only_current else E


def current_shortages(E: DataFrame) -> DataFrame:
    """Rows of E whose status is current, all columns unchanged."""
    return current_rows(E)


# ---------------------------------------------------------------- published views


def current_package_shortages(E: DataFrame) -> DataFrame:
    """Distinct current package-level rows, matched or not; drug, company and
    status compare case-insensitively and show their smallest spelling."""
    exact = [
        "product_ndc",
        "package_ndc",
        "package_description",
        "therapeutic_category",
        "initial_posting_date",
        "update_date",
    ]
    grouped = current_rows(E).groupBy(
        fold_case("shortage_generic_name").alias("_g"),
        fold_case("company_name").alias("_c"),
        fold_case("status").alias("_s"),
        *exact,
    )
    out = grouped.agg(
        smallest_spelling("shortage_generic_name").alias("generic_name"),
        smallest_spelling("company_name").alias("company_name"),
        smallest_spelling("status").alias("status"),
    )
    return out.select(
        "generic_name",
        "company_name",
        "status",
        "product_ndc",
        "package_ndc",
        "package_description",
        "therapeutic_category",
        "initial_posting_date",
        "update_date",
    )


def multi_package_shortages(E: DataFrame) -> DataFrame:
    """Matched products with notices on more than one package, any status,
    per product, drug name and company."""
    grouped = E.where(F.col("product_ndc").isNotNull()).groupBy(
        "product_ndc",
        fold_case("shortage_generic_name").alias("_g"),
        fold_case("company_name").alias("_c"),
    )
    out = grouped.agg(
        smallest_spelling("shortage_generic_name").alias("generic_name"),
        smallest_spelling("company_name").alias("manufacturer"),
        distinct_count("package_ndc").alias("affected_packages"),
    )
    return out.where(F.col("affected_packages") > 1).select(
        "product_ndc", "generic_name", "manufacturer", "affected_packages"
    )


def _company_rows(E: DataFrame) -> DataFrame:
    return E.where(F.col("company_name").isNotNull()).withColumn("_company_key", fold_case("company_name"))


def manufacturer_risk_analysis(E: DataFrame) -> DataFrame:
    """Per company: packages and products ever short, packages short now."""
    out = distinct_counts(
        _company_rows(E),
        ["_company_key"],
        {
            "affected_packages": ("package_ndc", None),
            "affected_products": ("product_ndc", None),
            "current_shortage_packages": ("package_ndc", is_current("status")),
        },
        {"company_name": "company_name"},
    )
    return out.select("company_name", "affected_packages", "affected_products", "current_shortage_packages")


def current_manufacturer_risk(E: DataFrame) -> DataFrame:
    """Per company: packages and products currently short."""
    out = distinct_counts(
        _company_rows(current_rows(E)),
        ["_company_key"],
        {
            "current_affected_packages": ("package_ndc", None),
            "current_affected_products": ("product_ndc", None),
        },
        {"company_name": "company_name"},
    )
    return out.select("company_name", "current_affected_packages", "current_affected_products")


VIEWS = {
    "current_package_shortages": current_package_shortages,
    "multi_package_shortages": multi_package_shortages,
    "manufacturer_risk_analysis": manufacturer_risk_analysis,
    "current_manufacturer_risk": current_manufacturer_risk,
}


# ---------------------------------------------------------------- company reports


def manufacturer_exposure(E: DataFrame) -> DataFrame:
    """Per company, distinct packages and products with any notice."""
    return manufacturer_risk_analysis(E).select("company_name", "affected_packages", "affected_products")


def top_manufacturers(E: DataFrame, n: int = 10) -> DataFrame:
    """Companies with the most packages currently short."""
    return top_k(
        current_manufacturer_risk(E),
        n,
        [F.col("current_affected_packages").desc(), F.col("company_name").asc()],
    )


def top_multi_package(E: DataFrame, n: int = 15) -> DataFrame:
    """Products with the most affected packages."""
    ranked = top_k(
        multi_package_shortages(E),
        n,
        [
            F.col("affected_packages").desc(),
            F.col("product_ndc").asc_nulls_first(),
            F.col("generic_name").asc_nulls_first(),
            F.col("manufacturer").asc_nulls_first(),
        ],
    )
    return ranked.select("generic_name", "manufacturer", "affected_packages", "product_ndc")


def multi_package_by_product(E: DataFrame) -> DataFrame:
    """Products with several affected packages per drug name, naming the
    company of the group's first notice (lowest shortage id) that has one. Ids
    run along the package, the drug and the company first, so these decide."""
    first_named = F.min(
        F.when(F.col("company_name").isNotNull(), F.struct("package_ndc", "shortage_generic_name", "company_name"))
    )
    grouped = E.where(
        F.col("product_ndc").isNotNull() & F.col("shortage_generic_name").isNotNull()
    ).groupBy("product_ndc", fold_case("shortage_generic_name").alias("_g"))
    out = grouped.agg(
        smallest_spelling("shortage_generic_name").alias("generic_name"),
        distinct_count("package_ndc").alias("affected_packages"),
        first_named.alias("_first"),
    )
    return out.where(F.col("affected_packages") > 1).select(
        "product_ndc",
        "generic_name",
        "affected_packages",
        F.col("_first.company_name").alias("manufacturer"),
    )


def labeler_portfolios(products_staged: DataFrame) -> DataFrame:
    """Catalogue portfolio per lower-cased labeler, in a form whose per-company
    sums are exact distinct counts without expanding every product of every
    labeler a company touches.

    A product listed under a single labeler key is counted once in that
    labeler's ``_single_products``. The rare products listed under several keys
    become (labeler, ``_shared_product``) rows, which are counted distinct per
    company, so a company touching two of their keys still counts them once."""
    pairs = (
        products_staged.where(F.col("labeler_name").isNotNull() & F.col("product_ndc").isNotNull())
        .select(fold_case("labeler_name").alias("_labeler_key"), "product_ndc")
        .distinct()
    )
    keys = F.count(F.lit(1)).over(Window.partitionBy("product_ndc"))
    tagged = pairs.withColumn("_keys", keys)
    single = (
        tagged.where(F.col("_keys") == 1)
        .groupBy("_labeler_key")
        .agg(F.count(F.lit(1)).alias("_single_products"))
        .select("_labeler_key", "_single_products", F.lit(None).cast("string").alias("_shared_product"))
    )
    shared = tagged.where(F.col("_keys") > 1).select(
        "_labeler_key", F.lit(None).cast("long").alias("_single_products"), F.col("product_ndc").alias("_shared_product")
    )
    return single.unionByName(shared)


def portfolios_of_pairs(touched: DataFrame, products_staged: DataFrame) -> DataFrame:
    """``(_company_key, total_ndc_portfolio)`` from distinct (``_company_key``,
    ``_labeler_key``) pairs: one join to the per-labeler table and one sum
    (companies touching no catalogued labeler are absent, a portfolio of 0)."""
    return (
        touched.join(labeler_portfolios(products_staged), "_labeler_key")
        .groupBy("_company_key")
        .agg(
            (F.coalesce(F.sum("_single_products"), F.lit(0)) + F.count_distinct("_shared_product"))
            .cast("long")
            .alias("total_ndc_portfolio")
        )
    )


def company_portfolios(company_rows: DataFrame, products_staged: DataFrame) -> DataFrame:
    """``(_company_key, total_ndc_portfolio)``: distinct catalogue products of
    all labelers that the company's rows resolve to."""
    touched = (
        company_rows.where(F.col("manufacturer").isNotNull())
        .select("_company_key", fold_case("manufacturer").alias("_labeler_key"))
        .distinct()
    )
    return portfolios_of_pairs(touched, products_staged)


def portfolio_risk(
    E: DataFrame, products_staged: DataFrame, min_portfolio: int = 5, n: int = 20
) -> DataFrame:
    """Companies with current shortages: short products against the whole
    catalogue portfolio of the labelers they sell, as a percentage.

    Each current row is tagged with its product, company spelling and labeler
    and reduced to distinct (company, kind, value) rows by a hash aggregation;
    the counts and the (company, labeler) pairs are read from those rows. The
    optimizer prunes each consumer to the columns it needs, so the pairs come
    from a second, narrow pass over the notices."""
    seen = tagged_values(
        _company_rows(current_rows(E)),
        ["_company_key"],
        [F.col("product_ndc"), F.col("company_name"), fold_case("manufacturer")],
    )
    kind = F.col("_kind")
    short = seen.groupBy("_company_key").agg(
        smallest_spelling(F.when(kind == 1, F.col("_value"))).alias("company_name"),
        F.count_if(kind == 0).alias("products_with_shortages"),
    )
    touched = seen.where(kind == 2).select("_company_key", F.col("_value").alias("_labeler_key"))
    out = short.join(portfolios_of_pairs(touched, products_staged), "_company_key", "left").withColumn(
        "total_ndc_portfolio", F.coalesce("total_ndc_portfolio", F.lit(0).cast("long"))
    )
    out = out.where(F.col("total_ndc_portfolio") >= min_portfolio).select(
        "company_name",
        "products_with_shortages",
        "total_ndc_portfolio",
        percent(F.col("products_with_shortages"), F.col("total_ndc_portfolio"), 2).alias(
            "shortage_rate_percent"
        ),
    )
    return top_k(out, n, [F.col("products_with_shortages").desc(), F.col("company_name").asc()])


def notice_measures(as_of: dt.date | str | None = None) -> list[Column]:
    """Aggregates over notices of one package, company and status: how many, and how long active."""
    age = days_active("initial_posting_date", as_of, COMPACT)
    return [
        F.count(F.lit(1)).alias("_notices"),
        F.sum(age).alias("_age_sum"),
        F.count(age).alias("_age_n"),
        F.max(age).alias("_age_max"),
    ]


def manufacturer_scorecard(
    E: DataFrame, products_staged: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """One row per company: notices, exposure, catalogue portfolio and the age
    of its current shortages.

    Notices of one package, company and status are combined first (``E`` may
    come combined, with its :func:`notice_measures`). Each row is tagged with its package, product,
    company spelling and labeler; the next, hash-based stage keeps one row per
    (company, kind, value) with whether any of its rows is current, and sums
    row counts and ages on the spelling rows (every row has exactly one). The
    company figures and the (company, labeler) pairs of current rows are read
    from those rows; the pairs use a second, narrow pass over the notices."""
    if "_notices" not in E.columns:
        E = E.groupBy("package_ndc", "product_ndc", "company_name", "manufacturer", "status").agg(*notice_measures(as_of))
    cur = F.col("_cur")
    seen = tagged_values(
        _company_rows(E).withColumn("_cur", is_current("status")),
        ["_company_key"],
        [F.col("package_ndc"), F.col("product_ndc"), F.col("company_name"), fold_case("manufacturer")],
        {"cur": cur},
        [
            F.sum("_notices").alias("_rows"),
            F.sum(F.when(cur, F.col("_notices")).otherwise(0)).alias("_cur_rows"),
            F.sum(F.when(cur, F.col("_age_sum"))).alias("_age_sum"),
            F.sum(F.when(cur, F.col("_age_n"))).alias("_age_n"),
            F.max(F.when(cur, F.col("_age_max"))).alias("_age_max"),
        ],
    )
    kind = F.col("_kind")
    any_cur = F.coalesce(F.col("_any_cur"), F.lit(False))
    on_names = kind == 2
    stats = seen.groupBy("_company_key").agg(
        smallest_spelling(F.when(on_names, F.col("_value"))).alias("company_name"),
        F.sum(F.when(on_names, F.col("_rows"))).alias("notices"),
        F.sum(F.when(on_names, F.col("_cur_rows"))).alias("current_notices"),
        F.count_if(kind == 0).alias("affected_packages"),
        F.count_if(kind == 1).alias("affected_products"),
        F.count_if((kind == 0) & any_cur).alias("current_shortage_packages"),
        F.count_if((kind == 1) & any_cur).alias("_current_products"),
        rounded_ratio(
            F.sum(F.when(on_names, F.col("_age_sum"))), F.sum(F.when(on_names, F.col("_age_n"))), 0
        ).alias("avg_days_active"),
        F.max(F.when(on_names, F.col("_age_max"))).cast("long").alias("longest_active_days"),
    )
    touched = seen.where((kind == 3) & any_cur).select(
        "_company_key", F.col("_value").alias("_labeler_key")
    )
    out = stats.join(portfolios_of_pairs(touched, products_staged), "_company_key", "left").withColumn(
        "total_ndc_portfolio", F.coalesce("total_ndc_portfolio", F.lit(0).cast("long"))
    )
    return out.select(
        "company_name",
        "notices",
        "current_notices",
        "affected_packages",
        "affected_products",
        "current_shortage_packages",
        "total_ndc_portfolio",
        percent(F.col("_current_products"), F.col("total_ndc_portfolio"), 2).alias(
            "shortage_rate_percent"
        ),
        "avg_days_active",
        "longest_active_days",
    )


# ---------------------------------------------------------------- brand and type


def brand_vs_generic(E: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Current shortages, branded against generic: rows, companies affected and
    mean days active (compact posting dates)."""
    rows = current_rows(E).where(F.col("initial_posting_date").isNotNull())
    return rows.groupBy(classify_brand("brand_name").alias("drug_type")).agg(
        F.count(F.lit(1)).alias("shortage_count"),
        companies_affected().alias("manufacturers_affected"),
        rounded_mean(days_active("initial_posting_date", as_of, COMPACT)).alias(
            "avg_days_in_shortage"
        ),
    )


def brand_duration(
    E: DataFrame, as_of: dt.date | str | None = None, only_current: bool = True
) -> DataFrame:
    """Dashboard comparison of branded and generic shortages by count and mean
    days active (ISO or compact posting dates), to one decimal."""
    rows = current_rows(E) if only_current else E
    rows = rows.where(F.col("initial_posting_date").isNotNull())
    return rows.groupBy(classify_brand("brand_name", branded="Branded").alias("drug_type")).agg(
        F.count(F.lit(1)).alias("shortage_count"),
        rounded_mean(days_active("initial_posting_date", as_of, ISO_THEN_COMPACT), 1).alias(
            "avg_days_active"
        ),
    )


def brand_share(E: DataFrame) -> DataFrame:
    """Share of current shortages that are branded or generic; always both rows."""
    branded = classify_brand("brand_name") == "Branded Drug"
    totals = current_rows(E).agg(
        F.count_if(branded).alias("b"), F.count(F.lit(1)).alias("t")
    )
    pairs = F.array(
        F.struct(F.lit("Branded Drug").alias("drug_type"), F.col("b").alias("shortage_count")),
        F.struct(F.lit("Generic/Unbranded").alias("drug_type"), (F.col("t") - F.col("b")).alias("shortage_count")),
    )
    return totals.select(F.inline(pairs), "t").select(
        "drug_type",
        "shortage_count",
        F.coalesce(rounded_ratio(F.col("shortage_count") * 100, F.col("t"), 1), F.lit(0.0)).alias(
            "share_pct"
        ),
    )


def product_type_duration(E: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Current shortages per product type: rows, companies, mean and longest
    days active."""
    rows = current_rows(E).where(
        F.col("product_type").isNotNull() & F.col("initial_posting_date").isNotNull()
    )
    age = days_active("initial_posting_date", as_of, COMPACT)
    return rows.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("current_shortages"),
        companies_affected().alias("manufacturers"),
        rounded_mean(age).alias("avg_days_active"),
        F.max(age).cast("long").alias("longest_active_days"),
    )


def product_type_counts(E: DataFrame) -> DataFrame:
    """Current shortages and companies per product type, no date filter."""
    return current_rows(E).where(F.col("product_type").isNotNull()).groupBy("product_type").agg(
        F.count(F.lit(1)).alias("shortage_count"), companies_affected().alias("manufacturers")
    )


def package_type_breakdown(E: DataFrame, only_current: bool = True) -> DataFrame:
    """Shortages per package container class of the package description."""
    rows = current_rows(E) if only_current else E
    rows = rows.where(F.col("package_description").isNotNull())
    return rows.groupBy(classify_package("package_description").alias("package_type")).agg(
        F.count(F.lit(1)).alias("shortage_count"), companies_affected().alias("manufacturers")
    )


def route_breakdown(E: DataFrame) -> DataFrame:
    """Current shortages per administration route class."""
    rows = current_rows(E).where(F.col("route").isNotNull())
    return rows.groupBy(classify_route("route").alias("administration_route")).agg(
        F.count(F.lit(1)).alias("shortage_count"),
        distinct_count("product_ndc").alias("products_affected"),
    )


def route_package_matrix(E: DataFrame) -> DataFrame:
    """Current shortages by route class and package class together."""
    rows = current_rows(E).where(
        F.col("route").isNotNull() & F.col("package_description").isNotNull()
    )
    return rows.groupBy(
        classify_route("route").alias("administration_route"),
        classify_package("package_description").alias("package_type"),
    ).agg(
        F.count(F.lit(1)).alias("shortage_count"),
        distinct_count("product_ndc").alias("products_affected"),
        companies_affected().alias("manufacturers"),
    )


def marketing_category_breakdown(E: DataFrame) -> DataFrame:
    """Current shortages per marketing category."""
    rows = current_rows(E).where(F.col("marketing_category").isNotNull())
    return rows.groupBy("marketing_category").agg(
        F.count(F.lit(1)).alias("shortage_count"),
        companies_affected().alias("manufacturers"),
        distinct_count("product_ndc").alias("products"),
    )


def shortage_overview(E: DataFrame) -> DataFrame:
    """One row of headline figures over all notices."""
    return E.agg(
        F.count(F.lit(1)).alias("total_shortages"),
        companies_affected().alias("affected_manufacturers"),
        distinct_count("product_ndc").alias("affected_products"),
        F.count_if(is_current("status")).alias("current_shortages"),
    )


MATCH_METRICS = ("Total Shortage Records", "Matched with NDC Data", "Unmatched (No NDC Found)")


def match_rate(E: DataFrame) -> DataFrame:
    """Notices that resolve to a catalogue product, as counts and shares."""
    totals = E.agg(
        F.count(F.lit(1)).alias("t"), F.count("product_ndc").alias("m")
    )
    counts = [F.col("t"), F.col("m"), F.col("t") - F.col("m")]
    pairs = F.array(
        *[F.struct(F.lit(m).alias("metric"), c.alias("count")) for m, c in zip(MATCH_METRICS, counts, strict=True)]
    )
    return totals.select(F.inline(pairs), "t").select(
        "metric", "count", percent(F.col("count"), F.col("t"), 2).alias("percentage")
    )


# ---------------------------------------------------------------- detail lists


def longest_active_shortages(
    E: DataFrame, as_of: dt.date | str | None = None, n: int = 50
) -> DataFrame:
    """Matched current shortages that have been active longest."""
    rows = current_rows(E).where(F.col("product_ndc").isNotNull())
    rows = rows.withColumn(
        "days_active", days_active("initial_posting_date", as_of, COMPACT).cast("long")
    )
    ranked = top_k(rows, n, [F.col("days_active").desc_nulls_last(), *notice_order()])
    return ranked.select(
        F.col("company_name").alias("manufacturer"),
        F.col("shortage_generic_name").alias("generic_name"),
        "brand_name",
        F.col("manufacturer").alias("ndc_labeler"),
        F.col("shortage_dosage_form").alias("dosage_form"),
        F.col("route").alias("administration_route"),
        "package_description",
        "product_type",
        F.col("initial_posting_date").alias("posted_date"),
        "days_active",
    )


def shortage_detail(E: DataFrame, as_of: dt.date | str | None = None, n: int = 50) -> DataFrame:
    """Dashboard list of matched current shortages, longest active first."""
    if not 10 <= n <= 100:
        raise ValueError("n must be between 10 and 100")
    return longest_active_shortages(E, as_of, n).select(
        "manufacturer",
        F.col("generic_name").alias("drug_name"),
        "brand_name",
        "dosage_form",
        "package_description",
        "product_type",
        "days_active",
    )


def package_shortage_view(joined_packaging: DataFrame, only_current: bool = False) -> DataFrame:
    """Distinct exact package-level rows of the exploratory package join."""
    rows = joined_packaging.where(is_current("status")) if only_current else joined_packaging
    return rows.select(
        "generic_name", "company_name", "status", "description", "product_ndc", "package_ndc"
    ).distinct()


# ---------------------------------------------------------------- trends and ages

# Age bands of current shortages, in days since posting: (upper bound, label).
AGE_BANDS = ((90, "under 90 days"), (365, "90 to 365 days"))
AGE_OVER = "over 365 days"
AGE_UNKNOWN = "unknown"


def monthly_shortage_postings(E: DataFrame) -> DataFrame:
    """Notices per posting month (posting dates read in any accepted shape; an
    unreadable date is the null month): notices, current notices and companies
    affected."""
    from scarcity.functions import DURATION_FORMATS, parse_date

    month = F.date_format(parse_date("initial_posting_date", DURATION_FORMATS), "yyyy-MM")
    return E.groupBy(month.alias("posting_month")).agg(
        F.count(F.lit(1)).alias("notices"),
        F.count_if(is_current("status")).alias("current_notices"),
        companies_affected().alias("companies"),
    )


def company_age_bands(E: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Current shortages per company and age band (days from a compact posting
    date to ``as_of``; unreadable dates form the band ``unknown``)."""
    age = days_active("initial_posting_date", as_of, COMPACT)
    band = F.when(age.isNull(), AGE_UNKNOWN)
    for bound, label in AGE_BANDS:
        band = band.when(age < bound, label)
    band = band.otherwise(AGE_OVER)
    rows = current_rows(E).where(F.col("company_name").isNotNull())
    return (
        rows.groupBy(fold_case("company_name").alias("_company_key"), band.alias("age_band"))
        .agg(smallest_spelling("company_name").alias("company_name"), F.count(F.lit(1)).alias("shortage_count"))
        # One spelling for all bands of a company; a company has at most one row per band here.
        .withColumn("company_name", F.min("company_name").over(Window.partitionBy("_company_key")))
        .select("company_name", "age_band", "shortage_count")
    )

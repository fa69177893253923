"""Who else supplies a drug that is short, and which products several labelers list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scarcity.functions import classify_brand, classify_package, classify_route, fold_case, is_current, percent


def alternative_supply(products: DataFrame, notices: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per drug with a product currently short: its products short and available, and the
    labelers that offer the available ones.

    A drug is an ingredient (trimmed, lower-cased) with a route class. ``products`` and
    ``notices`` are staged tables, ``catalogue`` has one row per package code. Notices are
    reduced to distinct package codes before any join."""
    codes = notices.where(is_current("status")).select("package_ndc").distinct()
    short = codes.join(catalogue, "package_ndc").select("product_ndc").distinct().withColumn("short", F.lit(True))
    drug = ["ingredient", "administration_route"]
    listed = (
        products.where(F.col("route").isNotNull() & (F.trim("generic_name") != "") & F.col("product_ndc").isNotNull())
        .select(
            F.lower(F.trim("generic_name")).alias(drug[0]),
            classify_route("route").alias(drug[1]),
            "product_ndc",
            "labeler_name",
        )
        .distinct()
        .join(short, "product_ndc", "left")
        .withColumn("short", F.coalesce("short", F.lit(False)))
    )
    counts = (
        listed.select(*drug, "product_ndc", "short")
        .distinct()
        .groupBy(*drug)
        .agg(F.count_if("short").alias("products_short"), F.count_if(~F.col("short")).alias("products_available"))
        .where("products_short > 0")
    )
    labelers = (
        listed.where(~F.col("short") & F.col("labeler_name").isNotNull())
        .groupBy(*drug, fold_case("labeler_name").alias("_labeler"))
        .agg(F.min("labeler_name").alias("name"))
        .groupBy(*drug)
        .agg(F.sort_array(F.collect_list("name")).alias("available_labelers"))
    )
    return counts.join(labelers, drug, "left").withColumn(
        "available_labelers", F.coalesce("available_labelers", F.array().cast("array<string>"))
    )


def labeler_portfolio_overlap(listings: DataFrame, E: DataFrame) -> DataFrame:
    """Products listed under several labeler spellings, with the companies whose portfolio
    counts them: those with a current notice that resolves to one of these labelers.

    ``listings`` holds ``product_ndc`` and ``labeler_name`` of every catalogue listing."""
    listed = listings.select("product_ndc", "labeler_name").dropna().distinct()
    several = listed.groupBy("product_ndc").agg(F.sort_array(F.collect_list("labeler_name")).alias("labeler_spellings"))
    several = several.where(F.size("labeler_spellings") > 1)
    # Distinct spellings first: the notices of a large company shrink to a few rows.
    current = (
        E.where(is_current("status") & F.col("company_name").isNotNull())
        .select("company_name", fold_case("manufacturer").alias("labeler"))
        .distinct()
        .withColumn("company", fold_case("company_name"))
    )
    names = current.groupBy("company").agg(F.min("company_name").alias("name"))
    sellers = current.where("labeler is not null").select("company", "labeler").distinct().join(names, "company")
    companies = (
        several.select("product_ndc", F.explode("labeler_spellings").alias("spelling"))
        .select("product_ndc", fold_case("spelling").alias("labeler"))
        .distinct()
        .join(sellers, "labeler")
        .groupBy("product_ndc")
        .agg(F.sort_array(F.collect_set("name")).alias("companies"))
    )
    return several.join(companies, "product_ndc", "left").withColumn(
        "companies", F.coalesce("companies", F.array().cast("array<string>"))
    )


RATE_KEYS = ("package_type", "administration_route", "drug_type")


def package_shortage_rates(notices: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Share of the packages in ``catalogue`` (one row each) that a current notice names, for each
    combination of package type, route and drug type and for all subtotals, which show "All".

    The notices are reduced to distinct package codes before they meet the catalogue."""
    short = notices.where(is_current("status")).select("package_ndc").distinct().withColumn("short", F.lit(True))
    classes = [classify_package("package_description"), classify_route("route"), classify_brand("brand_name")]
    packages = catalogue.select("package_ndc", *[c.alias(k) for c, k in zip(classes, RATE_KEYS, strict=True)])
    counted = (
        packages.join(short, "package_ndc", "left")
        .cube(*RATE_KEYS)
        .agg(
            *[F.when(F.grouping(k) == 1, "All").otherwise(F.col(k)).alias(f"_{k}") for k in RATE_KEYS],
            F.count("*").alias("packages"),
            F.count("short").alias("packages_short"),
        )
        .where("packages > 0")
    )
    return counted.select(
        *[F.col(f"_{k}").alias(k) for k in RATE_KEYS],
        "packages",
        "packages_short",
        percent(F.col("packages_short"), F.col("packages")).alias("short_pct"),
    )

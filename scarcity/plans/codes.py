"""Package codes that match nothing in the catalogue, and the products they could mean.

A code names a labeler, a product and a package in three groups of digits. Feeds write the
groups with or without leading zeros or dashes, list packages that the catalogue lacks, and
hold typing errors. All forms are brought to the nine digits of labeler and product.

Near codes are found with an index, not by comparing all pairs: two codes that differ in
one digit are equal once that digit is left out, and a code with two neighbouring digits
swapped is equal to one of its eight swapped forms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGITS = 9
PACKAGE_CODE = r"^([0-9]{1,5})-([0-9]{1,4})-[0-9]{1,2}\z"
PRODUCT_CODE = r"^([0-9]{1,5})-([0-9]{1,4})\z"


def _nine(code: Column, pattern: str) -> Column:
    filled = F.concat(F.lpad(F.regexp_extract(code, pattern, 1), 5, "0"), F.lpad(F.regexp_extract(code, pattern, 2), 4, "0"))
    return F.when(code.rlike(pattern), filled)


def package_digits(code: Column) -> Column:
    """The nine digits of labeler and product in a package code; null if it is unreadable."""
    return F.when(code.rlike(r"^[0-9]{11}\z"), F.substring(code, 1, DIGITS)).otherwise(_nine(code, PACKAGE_CODE))


def _without_one(digits: Column) -> Column:
    """The digits with each place masked in turn."""
    places = range(1, DIGITS + 1)
    return F.array(*[F.concat(F.substring(digits, 1, i - 1), F.lit("_"), F.substring(digits, i + 1, DIGITS)) for i in places])


def _swapped(digits: Column) -> Column:
    """The digits with each two neighbours swapped in turn."""
    return F.array(
        *[
            F.concat(
                F.substring(digits, 1, i - 1), F.substring(digits, i + 1, 1), F.substring(digits, i, 1), F.substring(digits, i + 2, DIGITS)
            )
            for i in range(1, DIGITS)
        ]
    )


def resolve_unmatched_codes(E: DataFrame, products: DataFrame) -> DataFrame:
    """``package_ndc``, ``product_ndc``, ``errors``, ``same_drug`` and ``notices`` of each unmatched code and
    each product that it could mean.

    With equal digits a product always counts; with one typing error only if the drug is the
    same: the name on some notice begins with a name of the product. Unreadable codes have no row.

    Every form of every product takes part, many times what the catalogue's files let the planner
    expect, so these joins ask for a shuffle: nothing here is small enough to send to every worker."""
    unmatched = E.where("product_ndc IS NULL AND package_ndc IS NOT NULL")
    # Repeated notices are counted before anything else, so a hot code is a few rows from here on.
    names = unmatched.groupBy("package_ndc", F.lower(F.trim("shortage_generic_name")).alias("name")).count()
    codes = (
        names.groupBy("package_ndc")
        .agg(F.sum("count").alias("notices"))
        .withColumn("digits", package_digits(F.col("package_ndc")))
        .where("digits IS NOT NULL")
    )
    listed = products.select("product_ndc", _nine(F.col("product_ndc"), PRODUCT_CODE).alias("listed")).where("listed IS NOT NULL").distinct()
    forms = F.array_distinct(F.concat(F.array("digits"), _without_one(F.col("digits")), _swapped(F.col("digits"))))
    asked = codes.select("package_ndc", "notices", "digits", F.explode(forms).alias("form"))
    known = listed.select("product_ndc", "listed", F.explode(F.concat(F.array("listed"), _without_one(F.col("listed")))).alias("form"))
    # Equal digits are also equal without any one of them; the whole form alone makes each pair come once.
    pairs = asked.join(known.hint("merge"), "form").where("form = digits OR digits <> listed")
    drug = products.select("product_ndc", F.lower(F.trim("generic_name")).alias("drug")).where("drug <> ''").distinct()
    same = F.coalesce(F.bool_or(F.startswith("name", "drug")), F.lit(False))
    return (
        pairs.select("package_ndc", "product_ndc", F.when(F.col("digits") == F.col("listed"), 0).otherwise(1).alias("errors"), "notices")
        .join(drug.hint("merge"), "product_ndc", "left")
        .join(names.select("package_ndc", "name").hint("merge"), "package_ndc")
        .groupBy("package_ndc", "product_ndc", "errors", "notices")
        .agg(same.alias("same_drug"))
        .where("errors = 0 OR same_drug")
        .select("package_ndc", "product_ndc", "errors", "same_drug", "notices")
    )

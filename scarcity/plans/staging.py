"""Flatten the raw feeds into the four staged tables: products, packages,
notices and contacts. Values are kept as delivered except that empty strings
become null and lists become ``;``-joined text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scarcity.functions import blank_to_null, join_list
from scarcity.operators import number_rows
from scarcity.schemas import NOTICE_ORDER

PRODUCT_TEXT = [
    "product_ndc",
    "generic_name",
    "labeler_name",
    "brand_name",
    "marketing_category",
    "dosage_form",
]
PRODUCT_TAIL = ["product_type", "marketing_start_date", "application_number"]


def flatten_products(products: DataFrame, wide: bool = False) -> DataFrame:
    """``raw_ndc``: the eleven product columns, one row per catalogue record
    (repeats kept). ``wide`` adds the four exploratory columns."""
    cols = [blank_to_null(c).alias(c) for c in PRODUCT_TEXT[:4]]
    cols.append(F.col("finished"))
    cols += [blank_to_null(c).alias(c) for c in PRODUCT_TEXT[4:]]
    cols.append(join_list("route").alias("route"))
    cols += [blank_to_null(c).alias(c) for c in PRODUCT_TAIL]
    if wide:
        cols += [
            blank_to_null("listing_expiration_date").alias("listing_expiration_date"),
            blank_to_null("marketing_end_date").alias("marketing_end_date"),
            join_list("pharm_class").alias("pharm_class"),
            blank_to_null("dea_schedule").alias("dea_schedule"),
        ]
    return products.select(*cols)


def explode_packaging(products: DataFrame, wide: bool = False) -> DataFrame:
    """``raw_ndc_packaging``: one row per package entry with its record's
    ``product_ndc``. A null or empty packaging list yields no rows."""
    entries = products.select(
        F.col("product_ndc").alias("_parent"), F.inline("packaging")
    )
    cols = [
        blank_to_null("package_ndc").alias("package_ndc"),
        blank_to_null("_parent").alias("product_ndc"),
        blank_to_null("description").alias("description"),
        blank_to_null("marketing_start_date").alias("marketing_start_date"),
    ]
    if wide:
        cols.append(blank_to_null("marketing_end_date").alias("marketing_end_date"))
    return entries.select(*cols)


def flatten_notices(notices: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged notice columns without the id: the presentation text is the
    staged dosage form and ``reason`` is always null. ``keep`` carries extra
    source columns through unchanged."""
    return notices.select(
        blank_to_null("package_ndc").alias("package_ndc"),
        blank_to_null("generic_name").alias("generic_name"),
        blank_to_null("company_name").alias("company_name"),
        blank_to_null("status").alias("status"),
        join_list("therapeutic_category").alias("therapeutic_category"),
        blank_to_null("initial_posting_date").alias("initial_posting_date"),
        blank_to_null("update_date").alias("update_date"),
        blank_to_null("presentation").alias("dosage_form"),
        F.lit(None).cast("string").alias("reason"),
        *keep,
    )


def stage_notices(notices: DataFrame, partitions: int | None = None) -> DataFrame:
    """``raw_drug_shortages``: staged notices numbered 1..N by ``shortage_id``
    along the notice columns (ascending, nulls first). Identical notices are
    interchangeable, so the numbering is the same on every rerun."""
    return number_rows(flatten_notices(notices), NOTICE_ORDER, "shortage_id", partitions)


def notices_wide(notices: DataFrame) -> DataFrame:
    """The fifteen source fields unchanged, without contact details."""
    return notices.select(
        "package_ndc",
        "generic_name",
        "company_name",
        "status",
        "therapeutic_category",
        "initial_posting_date",
        "update_date",
        "presentation",
        "availability",
        "shortage_reason",
        "update_type",
        "discontinued_date",
        "change_date",
        "resolved_note",
        "dosage_form",
    )


def contact_rows(notices: DataFrame) -> DataFrame:
    """One contact per notice whose contact text is neither null nor empty."""
    return notices.where(F.col("contact_info") != "").select("package_ndc", "contact_info")


def extract_contacts(notices: DataFrame, partitions: int | None = None) -> DataFrame:
    """``shortage_contacts``: contact rows numbered 1..N by ``contact_id``."""
    return number_rows(contact_rows(notices), ["package_ndc", "contact_info"], "contact_id", partitions)


def distinct_contacts(notices: DataFrame) -> DataFrame:
    """Distinct exact (package, contact) pairs with neither side missing."""
    return (
        notices.where(F.col("package_ndc").isNotNull() & (F.col("contact_info") != ""))
        .select("package_ndc", "contact_info")
        .distinct()
    )

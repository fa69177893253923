"""Small raw tables built by the tests. All names and values are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from scarcity.schemas import FEED_ARCHIVES, FEED_ENVELOPES, NDC_PRODUCTS, SHORTAGE_NOTICES

RECEIVED = dt.datetime(2024, 2, 1, 12, 0, tzinfo=dt.timezone.utc)


def product(ndc, labeler, brand, category, routes, ptype, packages, start=None, generic=None):
    return {
        "product_ndc": ndc,
        "generic_name": generic,
        "labeler_name": labeler,
        "brand_name": brand,
        "finished": True,
        "marketing_category": category,
        "dosage_form": None,
        "route": routes,
        "product_type": ptype,
        "marketing_start_date": start,
        "application_number": None,
        "listing_expiration_date": None,
        "marketing_end_date": None,
        "pharm_class": None,
        "dea_schedule": None,
        "packaging": [
            {"package_ndc": p, "description": d, "marketing_start_date": None, "marketing_end_date": None}
            for p, d in packages
        ]
        if packages is not None
        else None,
    }


def notice(package, generic, company, status, posted, updated, presentation=None, contact=None, received=RECEIVED):
    return {
        "package_ndc": package,
        "generic_name": generic,
        "company_name": company,
        "status": status,
        "therapeutic_category": None,
        "initial_posting_date": posted,
        "update_date": updated,
        "presentation": presentation,
        "contact_info": contact,
        "availability": None,
        "shortage_reason": None,
        "update_type": None,
        "discontinued_date": None,
        "change_date": None,
        "resolved_note": None,
        "dosage_form": None,
        "received_at": received,
    }


# Eight notices over six products: the golden example of the report semantics.
GOLDEN_PRODUCTS = [
    product("0001-0001", "Acme", "Alphex", "NDA", ["ORAL"], "RX",
            [("0001-0001-01", "100 TABLET in 1 BOTTLE"), ("0001-0001-02", "3 BLISTER PACK in 1 CARTON")]),
    product("0001-0002", "Acme", None, "ANDA", ["INTRAMUSCULAR", "INTRAVENOUS"], "RX",
            [("0001-0002-01", "10 VIAL in 1 CARTON")]),
    product("0001-0003", "Acme", "", "ANDA", ["CONJUNCTIVAL"], "OTC", [("0001-0003-01", "1 KIT")]),
    product("0001-0004", "Acme", None, "ANDA", ["TOPICAL"], "OTC", []),
    product("0001-0005", "Acme", None, "BULK", None, "BULK", None),
    product("0002-0001", "Borel", "Zetra", "NDA", ["RESPIRATORY (INHALATION)"], "RX",
            [("0002-0001-01", "1 CANISTER in 1 POUCH")]),
]

GOLDEN_NOTICES = [
    notice(None, "thetanib", None, "To Be Discontinued", None, ""),
    notice("0001-0001-01", "alphacillin", "Acme", "Current", "20240101", "20240111"),
    notice("0001-0001-02", "alphacillin", "Acme", "Current", "20240120", "20240125"),
    notice("0001-0002-01", "betamol", "Acme", "Current", "2024-01-11", "20240130"),
    notice("0001-0003-01", "gammazole", "Acme", "Current", "01/21/2024", "01/29/2024"),
    notice("0002-0001-01", "zetapril", "Borel", "Current", "20231202", "20240101"),
    notice("0002-0001-01", "zetapril", "Borel", "Resolved", "20230101", "20230301"),
    notice("9999-9999-99", "omegastat", "Corvo", "Current", "20240230", None),
]

GOLDEN_AS_OF = dt.date(2024, 1, 31)


def write_tables(
    spark: SparkSession, folder: str, products: list[dict], notices: list[dict], envelopes: list[dict] | None = None
) -> str:
    """Write raw tables as ``<folder>/<name>.parquet`` and return the folder."""
    spark.createDataFrame(products, NDC_PRODUCTS).coalesce(1).write.parquet(f"{folder}/ndc_products.parquet")
    spark.createDataFrame(notices, SHORTAGE_NOTICES).coalesce(1).write.parquet(
        f"{folder}/shortage_notices.parquet"
    )
    spark.createDataFrame(envelopes or [], FEED_ENVELOPES).coalesce(1).write.parquet(
        f"{folder}/feed_envelopes.parquet"
    )
    spark.createDataFrame([], FEED_ARCHIVES).write.parquet(f"{folder}/feed_archives.parquet")
    return folder


def rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)

"""Declared schemas, keys and column widths of the raw and staged tables."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

PACKAGE_ENTRY = T.StructType(
    [
        T.StructField("package_ndc", S),
        T.StructField("description", S),
        T.StructField("marketing_start_date", S),
        T.StructField("marketing_end_date", S),
    ]
)

# Raw product catalogue, one row per catalogue record as the feed delivers it.
NDC_PRODUCTS = T.StructType(
    [
        T.StructField("product_ndc", S),
        T.StructField("generic_name", S),
        T.StructField("labeler_name", S),
        T.StructField("brand_name", S),
        T.StructField("finished", T.BooleanType()),
        T.StructField("marketing_category", S),
        T.StructField("dosage_form", S),
        T.StructField("route", T.ArrayType(S)),
        T.StructField("product_type", S),
        T.StructField("marketing_start_date", S),
        T.StructField("application_number", S),
        T.StructField("listing_expiration_date", S),
        T.StructField("marketing_end_date", S),
        T.StructField("pharm_class", T.ArrayType(S)),
        T.StructField("dea_schedule", S),
        T.StructField("packaging", T.ArrayType(PACKAGE_ENTRY)),
    ]
)

# Raw shortage notices, one row per notice as the shortage feed delivers it.
SHORTAGE_NOTICES = T.StructType(
    [
        T.StructField("package_ndc", S),
        T.StructField("generic_name", S),
        T.StructField("company_name", S),
        T.StructField("status", S),
        T.StructField("therapeutic_category", T.ArrayType(S)),
        T.StructField("initial_posting_date", S),
        T.StructField("update_date", S),
        T.StructField("presentation", S),
        T.StructField("contact_info", S),
        T.StructField("availability", S),
        T.StructField("shortage_reason", S),
        T.StructField("update_type", S),
        T.StructField("discontinued_date", S),
        T.StructField("change_date", S),
        T.StructField("resolved_note", S),
        T.StructField("dosage_form", S),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Landed feed deliveries: the JSON text of each delivered file.
FEED_ENVELOPES = T.StructType(
    [
        T.StructField("envelope_id", T.LongType()),
        T.StructField("feed", S),
        T.StructField("file_name", S),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("payload", S),
    ]
)

# Landed zip archives of both feeds, as published.
FEED_ARCHIVES = T.StructType(
    [
        T.StructField("archive_id", T.LongType()),
        T.StructField("feed", S),
        T.StructField("file_name", S),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

RAW_TABLES = {
    "ndc_products": NDC_PRODUCTS,
    "shortage_notices": SHORTAGE_NOTICES,
    "feed_envelopes": FEED_ENVELOPES,
    "feed_archives": FEED_ARCHIVES,
}


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def _struct(spec: str) -> T.StructType:
    """Build a StructType from ``"name type, name type"`` with simple types."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name]))
    return T.StructType(fields)


def ddl(schema: T.StructType) -> str:
    """``name type, ...`` text of a flat schema, usable in ``from_json``."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


# Staged tables (the four normalised tables) and the enriched table.
RAW_NDC = _struct(
    "product_ndc string, generic_name string, labeler_name string, brand_name string, "
    "finished boolean, marketing_category string, dosage_form string, route string, "
    "product_type string, marketing_start_date string, application_number string"
)
RAW_NDC_WIDE = _struct(
    ddl(RAW_NDC) + ", listing_expiration_date string, marketing_end_date string, "
    "pharm_class string, dea_schedule string"
)
RAW_NDC_PACKAGING = _struct(
    "package_ndc string, product_ndc string, description string, marketing_start_date string"
)
RAW_DRUG_SHORTAGES = _struct(
    "shortage_id bigint, package_ndc string, generic_name string, company_name string, "
    "status string, therapeutic_category string, initial_posting_date string, "
    "update_date string, dosage_form string, reason string"
)
SHORTAGE_CONTACTS = _struct("contact_id bigint, package_ndc string, contact_info string")
SHORTAGES_WITH_NDC = _struct(
    "shortage_id bigint, package_ndc string, shortage_generic_name string, company_name string, "
    "status string, therapeutic_category string, initial_posting_date string, "
    "update_date string, shortage_dosage_form string, reason string, product_ndc string, "
    "package_description string, package_marketing_start_date string, ndc_generic_name string, "
    "manufacturer string, brand_name string, finished boolean, marketing_category string, "
    "ndc_dosage_form string, route string, product_type string, application_number string"
)

STAGED_TABLES = {
    "raw_ndc": RAW_NDC,
    "raw_ndc_packaging": RAW_NDC_PACKAGING,
    "raw_drug_shortages": RAW_DRUG_SHORTAGES,
    "shortage_contacts": SHORTAGE_CONTACTS,
}

# Primary key of each staged table.
KEYS = {
    "raw_ndc": "product_ndc",
    "raw_ndc_packaging": "package_ndc",
    "raw_drug_shortages": "shortage_id",
    "shortage_contacts": "contact_id",
}

# Declared column widths in characters, per staged table (VARCHAR sizes of the
# relational schema the staged tables are loaded into).
WIDTHS = {
    "raw_ndc": {
        "product_ndc": 20,
        "labeler_name": 255,
        "brand_name": 255,
        "marketing_category": 100,
        "dosage_form": 100,
        "product_type": 100,
        "marketing_start_date": 20,
        "application_number": 50,
    },
    "raw_ndc_packaging": {
        "package_ndc": 30,
        "product_ndc": 20,
        "marketing_start_date": 20,
    },
    "raw_drug_shortages": {
        "package_ndc": 30,
        "company_name": 255,
        "status": 50,
        "therapeutic_category": 100,
        "initial_posting_date": 20,
        "update_date": 20,
        "dosage_form": 100,
    },
    "shortage_contacts": {
        "package_ndc": 30,
    },
}

# Order that numbers notices: shortage_id runs 1..N along these staged columns,
# each ascending with nulls first.
NOTICE_ORDER = [
    "package_ndc",
    "generic_name",
    "company_name",
    "status",
    "therapeutic_category",
    "initial_posting_date",
    "update_date",
    "dosage_form",
]

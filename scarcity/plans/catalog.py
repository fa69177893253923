"""The report views as views of the Spark catalog, so that any session can query them by SQL.

With a shared metastore they outlive the application and serve every cluster on it. The stored
enriched table is one view over the files of one snapshot, and the four report views read it. To
publish a new snapshot, only that one view is replaced: a single catalog operation, after which all
reports show the new snapshot. Until then, and also when a run stops before it, all of them show the old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from scarcity.plans import refresh
from scarcity.plans.reports import CURRENT_PARTITION
from scarcity.schemas import SHORTAGES_WITH_NDC
from scarcity.sources.store import SnapshotStore

#: Definition of each report view over the enriched table ``{E}``. Names compare without regard to case and
#: show their smallest spelling.
VIEW_SQL = {
    "current_package_shortages": """
        SELECT array_min(collect_set(shortage_generic_name)) AS generic_name,
               array_min(collect_set(company_name)) AS company_name,
               array_min(collect_set(status)) AS status,
               product_ndc, package_ndc, package_description, therapeutic_category, initial_posting_date, update_date
        FROM {E}
        WHERE is_current
        GROUP BY lower(shortage_generic_name), lower(company_name), lower(status), product_ndc, package_ndc,
                 package_description, therapeutic_category, initial_posting_date, update_date""",
    "multi_package_shortages": """
        SELECT product_ndc,
               array_min(collect_set(shortage_generic_name)) AS generic_name,
               array_min(collect_set(company_name)) AS manufacturer,
               count(DISTINCT package_ndc) AS affected_packages
        FROM {E}
        WHERE product_ndc IS NOT NULL
        GROUP BY product_ndc, lower(shortage_generic_name), lower(company_name)
        HAVING count(DISTINCT package_ndc) > 1""",
    "manufacturer_risk_analysis": """
        SELECT array_min(collect_set(company_name)) AS company_name,
               count(DISTINCT package_ndc) AS affected_packages,
               count(DISTINCT product_ndc) AS affected_products,
               count(DISTINCT package_ndc) FILTER (WHERE is_current) AS current_shortage_packages
        FROM (SELECT DISTINCT company_name, package_ndc, product_ndc, is_current FROM {E} WHERE company_name IS NOT NULL)
        GROUP BY lower(company_name)""",
    "current_manufacturer_risk": """
        SELECT array_min(collect_set(company_name)) AS company_name,
               count(DISTINCT package_ndc) AS current_affected_packages,
               count(DISTINCT product_ndc) AS current_affected_products
        FROM (SELECT DISTINCT company_name, package_ndc, product_ndc FROM {E} WHERE is_current AND company_name IS NOT NULL)
        GROUP BY lower(company_name)""",
}


def publish_to_catalog(store: SnapshotStore, database: str = "scarcity") -> list[str]:
    """Point the views of ``database`` at the current snapshot of ``store`` and return their full names.

    Missing views are created. A store without an enriched table changes nothing and
    gives no names."""
    spark, snapshot = store.spark, store.current_id(refresh.ENRICHED)
    if snapshot is None:
        return []
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = {name: f"{database}.{name}" for name in [refresh.ENRICHED_TABLE, *VIEW_SQL]}
    E = names[refresh.ENRICHED_TABLE]
    path = store.table_path(snapshot, refresh.ENRICHED_TABLE)
    if spark.read.schema(SHORTAGES_WITH_NDC).parquet(path).isEmpty():  # no files that could tell the columns
        columns = [f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in SHORTAGES_WITH_NDC]
        rows = f"SELECT {', '.join(columns)}, false AS is_current WHERE false"
    else:
        # Partition values are read as text.
        current = f"{CURRENT_PARTITION} = 'true' AS is_current"
        rows = f"SELECT {', '.join(SHORTAGES_WITH_NDC.names)}, {current} FROM parquet.`{path}`"
    spark.sql(f"CREATE OR REPLACE VIEW {E} AS {rows}")
    for name, definition in VIEW_SQL.items():
        spark.sql(f"CREATE VIEW IF NOT EXISTS {names[name]} AS {definition.format(E=E)}")
    return list(names.values())


def catalog_rows(store: SnapshotStore, database: str = "scarcity") -> DataFrame:
    """Publish to the catalog, then count the rows of every view by SQL: (view_name, row_count)."""
    spark = store.spark
    counts = spark.createDataFrame([], "view_name string, row_count bigint")
    for name in publish_to_catalog(store, database):
        counts = counts.union(spark.sql(f"SELECT '{name}', count(*) FROM {name}"))
    return counts

"""Full refresh: stage the feeds, validate, publish the four staged tables as
one snapshot, build the enriched table from that snapshot and publish the
report views over it.

A snapshot is committed only after all of its tables are written, so a run
stopped at any point leaves the previous tables current and can simply be rerun:
it ends in the state of an uninterrupted run.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scarcity.functions import is_current
from scarcity.operators import keep_first
from scarcity.plans import enrich as enrich_plan
from scarcity.plans import quality, reports, staging
from scarcity.schemas import KEYS, SHORTAGES_WITH_NDC, STAGED_TABLES, WIDTHS
from scarcity.sources.store import SnapshotStore, new_snapshot_id

LOG = logging.getLogger(__name__)

STAGED = "staged"
ENRICHED = "enriched"
VIEWS = "views"
CHECKS = "quality_checks"
GATE = "quality_gate"
ENRICHED_TABLE = "shortages_with_ndc"

# The staged dosage form of a notice is its presentation text, which has no width.
LOADED_WIDTHS = WIDTHS | {
    "raw_drug_shortages": {c: w for c, w in WIDTHS["raw_drug_shortages"].items() if c != "dosage_form"}
}


def _reduce_keeping_null_keys(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """``keep_first`` per non-null key; rows with a null key are kept as they
    are so that validation reports them."""
    reduced = keep_first(df, key, order)
    return reduced.unionByName(df.where(F.col(key).isNull()))


def unique_keys(products_staged: DataFrame, packages_staged: DataFrame) -> dict[str, DataFrame]:
    """The product and package tables that a refresh publishes: repeated codes
    reduced to their earliest marketing start, nulls last."""
    return {
        "raw_ndc": _reduce_keeping_null_keys(products_staged, "product_ndc", ["marketing_start_date"]),
        "raw_ndc_packaging": _reduce_keeping_null_keys(packages_staged, "package_ndc", ["marketing_start_date"]),
    }


def candidate_tables(products: DataFrame, notices: DataFrame) -> dict[str, DataFrame]:
    """The four staged tables a refresh would publish."""
    return {
        **unique_keys(staging.flatten_products(products), staging.explode_packaging(products)),
        "raw_drug_shortages": staging.stage_notices(notices),
        "shortage_contacts": staging.extract_contacts(notices),
    }


def violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: candidate rows and violations (null or repeated keys, package
    rows whose product is missing, and rows with a value over its width)."""
    parts = []
    for name, df in tables.items():
        key = KEYS[name]
        counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        key_bad = counts.agg(
            F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("_n") > 1), F.col("_n"))), F.lit(0))
        )
        too_long = None
        for c, w in LOADED_WIDTHS.get(name, {}).items():
            cond = F.length(c) > w
            too_long = cond if too_long is None else (too_long | cond)
        rows = df.agg(
            F.count(F.lit(1)).alias("candidate_rows"),
            F.count_if(F.coalesce(too_long, F.lit(False))).alias("w"),
        )
        # Each count is a one-row aggregate, attached as a scalar subquery.
        total = rows.withColumn("v", key_bad.scalar())
        if name == "raw_ndc_packaging":
            orphans = quality.orphan_rows(df, tables["raw_ndc"], "product_ndc").agg(F.count(F.lit(1)))
            total = total.withColumn("o", orphans.scalar())
        else:
            total = total.withColumn("o", F.lit(0).cast("long"))
        parts.append(
            total.select(
                F.lit(name).alias("table_name"),
                "candidate_rows",
                (F.col("v") + F.col("w") + F.col("o")).cast("long").alias("violations"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class RefreshOutcome:
    report: DataFrame
    published: bool
    snapshot_id: str | None


def full_refresh(store: SnapshotStore, products: DataFrame, notices: DataFrame) -> RefreshOutcome:
    """Validate the four candidate tables and publish them together, or
    publish nothing and keep the previous snapshot.

    The candidates are written once into a new, uncommitted snapshot folder and
    validated from those files, so what is checked is exactly what would be
    published; the commit record is written only when every count is 0. The
    one-row-per-table report is tiny and is built on the driver."""
    spark = store.spark
    sid = new_snapshot_id()
    for name, df in candidate_tables(products, notices).items():
        store.write(sid, name, df)
    written = {
        name: spark.read.schema(STAGED_TABLES[name]).parquet(store.table_path(sid, name))
        for name in STAGED_TABLES
    }
    counts = violations(written).collect()
    published = all(r["violations"] == 0 for r in counts)
    if published:
        store.commit(sid, STAGED, list(STAGED_TABLES))
    report = spark.createDataFrame(
        [(r["table_name"], r["candidate_rows"], r["violations"], published) for r in counts],
        "table_name string, candidate_rows bigint, violations bigint, published boolean",
    )
    return RefreshOutcome(report, published, sid if published else None)


def write_enriched(store: SnapshotStore, sid: str, E: DataFrame) -> DataFrame:
    """Write E into a snapshot, current notices apart from the others, and return it read back."""
    marked = E.withColumn(reports.CURRENT_PARTITION, F.coalesce(is_current("status"), F.lit(False)))
    path = store.write(sid, ENRICHED_TABLE, marked, partition_by=reports.CURRENT_PARTITION)
    return store.spark.read.schema(SHORTAGES_WITH_NDC).parquet(path).select(*SHORTAGES_WITH_NDC.names)


def stored_enriched(store: SnapshotStore) -> DataFrame:
    """The current enriched table with its partition column, for any report on E: those
    on current notices then read the files of current notices only."""
    marked = T.StructType([*SHORTAGES_WITH_NDC.fields, T.StructField(reports.CURRENT_PARTITION, T.BooleanType())])
    return store.read(ENRICHED, ENRICHED_TABLE, marked)


def build_enriched(
    store: SnapshotStore, staged_notices: DataFrame, products_staged: DataFrame, packages_staged: DataFrame
) -> DataFrame:
    """Build E from staged tables, publish it as the current enriched table and
    return it read back from the store."""
    E = enrich_plan.enrich(staged_notices, enrich_plan.catalogue(products_staged, packages_staged))
    sid = new_snapshot_id()
    write_enriched(store, sid, E)
    store.commit_together(sid, {ENRICHED: [ENRICHED_TABLE], VIEWS: list(reports.VIEWS)})
    return store.read(ENRICHED, ENRICHED_TABLE, SHORTAGES_WITH_NDC)


def publish_views(E: DataFrame, global_views: bool = False) -> list[str]:
    """Register the enriched table and the four report views as session (or
    global) temporary views; each view stays a lazy plan over E."""
    names = []
    register = "createOrReplaceGlobalTempView" if global_views else "createOrReplaceTempView"
    getattr(E, register)(ENRICHED_TABLE)
    names.append(ENRICHED_TABLE)
    for name, view in reports.VIEWS.items():
        getattr(view(E), register)(name)
        names.append(name)
    return names


def published_objects(store: SnapshotStore) -> DataFrame:
    """The published tables and views with the rows that each holds; what is not
    published gives no row.

    Everything comes from the store, so any later session sees the same objects. A
    view is published by name: its rows are those of its definition over the stored
    enriched table."""
    E = store.read(ENRICHED, ENRICHED_TABLE, SHORTAGES_WITH_NDC)
    found = [(name, "table", "exists", store.read(STAGED, name)) for name in store.tables(STAGED)]
    # Without notices the enriched table, partitioned by status, has no files that tell its columns.
    found += [(name, "table", "exists", E) for name in store.tables(ENRICHED)]
    found += [(name, "view", "available", reports.VIEWS[name](E)) for name in store.tables(VIEWS)]
    counts = store.spark.createDataFrame([], "object_name string, kind string, status string, row_count bigint")
    for name, kind, status, rows in found:
        labels = [F.lit(name).alias("object_name"), F.lit(kind).alias("kind"), F.lit(status).alias("status")]
        counts = counts.union(rows.agg(F.count(F.lit(1)).alias("row_count")).select(*labels, "row_count"))
    return counts


STEP_SCHEMA = T.StructType(
    [
        T.StructField("step", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def end_to_end(store: SnapshotStore, products: DataFrame, notices: DataFrame) -> DataFrame:
    """Run the refresh steps in order, stopping at the first failure; later
    steps are reported as skipped.

    All tables go into one new snapshot folder. The whole catalogue is staged
    there; validation and publishing reduce it to unique codes, while the enriched
    table is built from the whole of it, by the same rules as on its own. A single
    commit in the last step makes the staged and the enriched tables current
    together, so a run that fails or stops earlier changes nothing for readers."""
    spark = store.spark
    sid = new_snapshot_id()
    results: list[tuple] = []
    failed = False

    def run(step: str, action) -> None:
        nonlocal failed
        if failed:
            results.append((step, "skipped", None))
            return
        try:
            ok, count = action()
        except Exception:  # a failing step stops the run; the cause is logged
            LOG.exception("refresh step %s failed", step)
            ok, count = False, None
        results.append((step, "done" if ok else "failed", count))
        failed = failed or not ok

    def written(name: str, df: DataFrame, schema: T.StructType) -> DataFrame:
        return spark.read.schema(schema).parquet(store.write(sid, name, df))

    staged: dict[str, DataFrame] = {}

    def stage(table: str, name: str, build, source: DataFrame):
        staged[table] = written(name, build(source), STAGED_TABLES[table])
        return True, staged[table].count()

    def candidates() -> dict[str, DataFrame]:
        return staged | unique_keys(staged["raw_ndc"], staged["raw_ndc_packaging"])

    def validate():
        total = sum(r["violations"] for r in violations(candidates()).collect())
        return total == 0, total

    def publish():
        for table in ("raw_ndc", "raw_ndc_packaging"):
            store.write(sid, table, candidates()[table])
        return True, None

    def enrich():
        catalogue = enrich_plan.catalogue(staged["raw_ndc"], staged["raw_ndc_packaging"])
        return True, write_enriched(store, sid, enrich_plan.enrich(staged["raw_drug_shortages"], catalogue)).count()

    def views():
        store.commit_together(
            sid, {STAGED: list(STAGED_TABLES), ENRICHED: [ENRICHED_TABLE], VIEWS: list(reports.VIEWS)}
        )
        publish_views(store.read(ENRICHED, ENRICHED_TABLE, SHORTAGES_WITH_NDC))
        return True, None

    run("stage_products", lambda: stage("raw_ndc", "all_products", staging.flatten_products, products))
    run("stage_packages", lambda: stage("raw_ndc_packaging", "all_packages", staging.explode_packaging, products))
    run("stage_notices", lambda: stage("raw_drug_shortages", "raw_drug_shortages", staging.stage_notices, notices))
    run("stage_contacts", lambda: stage("shortage_contacts", "shortage_contacts", staging.extract_contacts, notices))
    run("validate", validate)
    run("publish", publish)
    run("enrich", enrich)
    run("publish_views", views)
    return spark.createDataFrame(results, STEP_SCHEMA)


def run_quality_checks(store: SnapshotStore, E: DataFrame) -> quality.CheckReport:
    """Run the check suite on E and store its results as a committed table."""
    report = quality.run_checks(E)
    store.publish(CHECKS, {"results": report.results})
    stored = store.read(CHECKS, "results", quality.RESULT_SCHEMA)
    return quality.CheckReport(stored, report.failed)


def quality_gate(
    store: SnapshotStore, thresholds: Mapping[str, quality.Limits] = quality.DEFAULT_THRESHOLDS
) -> quality.CheckReport:
    """Hold the stored enriched table against thresholds and store one row per
    threshold, whether it passed or not."""
    report = quality.gate(store.read(ENRICHED, ENRICHED_TABLE, SHORTAGES_WITH_NDC), thresholds)
    store.publish(GATE, {"results": report.results})
    return quality.CheckReport(store.read(GATE, "results", quality.GATE_SCHEMA), report.failed)

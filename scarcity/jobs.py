"""Runnable jobs: each takes a Spark session and the folder that holds the raw
tables (``ndc_products``, ``shortage_notices``, ``feed_envelopes``, ``feed_archives``
as ``<name>.parquet``) and returns the result as a lazy DataFrame.

Jobs that store tables write under a store folder; by default a fresh folder
under the session's warehouse directory (``spark.sql.warehouse.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from scarcity.plans import enrich as enrich_plan
from scarcity.plans import episodes, profile, quality, reports, staging, supply
from scarcity.sources.raw import RawTables, read_as_stored


def _raw(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables(spark, data_dir)


def enriched(
    spark: SparkSession, data_dir: str, with_products: bool = True, numbered: bool = False
) -> DataFrame:
    """E, the enriched notices. ``numbered`` adds ``shortage_id`` (the only
    part that needs the ordered numbering); ``with_products=False`` leaves out
    the product columns for plans that do not read them."""
    raw = _raw(spark, data_dir)
    staged = staging.stage_notices(raw.notices) if numbered else None
    return enrich_plan.enriched_from_raw(raw.notices, raw.products, with_products, staged)


def _combinations(spark: SparkSession, data_dir: str, *columns: str, with_products: bool = False) -> DataFrame:
    """E with one row per combination of these notice columns, for reports that count distinct values."""
    raw = _raw(spark, data_dir)
    return enrich_plan.enriched_combinations(raw.notices, raw.products, columns, with_products)


# ---------------------------------------------------------------- staging


def flatten_products(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Stage catalogue records as the product table ``raw_ndc``: write it and
    return it read back."""
    return _stage(spark, store_root, "raw_ndc", staging.flatten_products(_raw(spark, data_dir).products))


def flatten_products_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue records with the product columns plus the listing expiration, marketing end
    date, pharmacologic classes and DEA schedule, for exploration."""
    return staging.flatten_products(_raw(spark, data_dir).products, wide=True)


def explode_packaging(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Stage package entries as ``raw_ndc_packaging``: write it and return it
    read back."""
    return _stage(
        spark, store_root, "raw_ndc_packaging", staging.explode_packaging(_raw(spark, data_dir).products)
    )


def flatten_shortage_notices(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Stage notices as the numbered notice table ``raw_drug_shortages``: write
    it and return it read back."""
    return _stage(spark, store_root, "raw_drug_shortages", staging.stage_notices(_raw(spark, data_dir).notices))


def shortage_notices_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices with their fifteen source fields unchanged (no contact details), for
    exploration."""
    return staging.notices_wide(_raw(spark, data_dir).notices)


def extract_contacts(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Stage notice contacts as ``shortage_contacts``: write it and return it
    read back."""
    return _stage(spark, store_root, "shortage_contacts", staging.extract_contacts(_raw(spark, data_dir).notices))


def distinct_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (package code, contact) pairs from the notices, comparing text exactly."""
    return staging.distinct_contacts(_raw(spark, data_dir).notices)


# ---------------------------------------------------------------- joins


def join_packaging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices joined to every package entry with the same code, without product columns; an
    exploratory join that keeps repeated entries."""
    raw = _raw(spark, data_dir)
    return enrich_plan.join_packaging(
        staging.notices_wide(raw.notices), staging.explode_packaging(raw.products)
    )


def unmatched_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices whose package code resolves to no catalogue product."""
    raw = _raw(spark, data_dir)
    return enrich_plan.unmatched_shortages(raw.notices, staging.explode_packaging(raw.products))


def package_shortage_view(spark: SparkSession, data_dir: str, only_current: bool = False) -> DataFrame:
    """Distinct package-level rows of drug, company, status, package and product from the
    exploratory package join."""
    return reports.package_shortage_view(join_packaging(spark, data_dir), only_current)


def current_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched notices whose status is current, with their shortage ids."""
    return reports.current_shortages(enriched(spark, data_dir, numbered=True))


# ---------------------------------------------------------------- views and reports


def current_package_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first published view: distinct current package-level shortage rows, matched or not."""
    shown = ["package_ndc", "generic_name", "company_name", "status"]
    shown += ["therapeutic_category", "initial_posting_date", "update_date"]
    return reports.current_package_shortages(_combinations(spark, data_dir, *shown))


def multi_package_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second published view: products with notices on more than one of their packages."""
    return reports.multi_package_shortages(_combinations(spark, data_dir, "package_ndc", "generic_name", "company_name"))


def manufacturer_risk_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The third published view: per company, packages and products ever short and packages
    short now."""
    return reports.manufacturer_risk_analysis(_combinations(spark, data_dir, "package_ndc", "company_name", "status"))


def current_manufacturer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourth published view: per company, packages and products currently short."""
    return reports.current_manufacturer_risk(_combinations(spark, data_dir, "package_ndc", "company_name", "status"))


def manufacturer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company, distinct packages and products with any shortage notice."""
    return reports.manufacturer_exposure(_combinations(spark, data_dir, "package_ndc", "company_name", "status"))


def approx_manufacturer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company exposure with approximate distinct counts, for very large notice volumes."""
    return profile.approx_manufacturer_exposure(enriched(spark, data_dir, with_products=False))


def top_manufacturers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The companies with the most packages currently in shortage."""
    return reports.top_manufacturers(_combinations(spark, data_dir, "package_ndc", "company_name", "status"), n)


def top_multi_package(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The products with the most affected packages."""
    return reports.top_multi_package(_combinations(spark, data_dir, "package_ndc", "generic_name", "company_name"), n)


def multi_package_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with several affected packages per drug name, naming the company of the first
    notice."""
    return reports.multi_package_by_product(_combinations(spark, data_dir, "package_ndc", "generic_name", "company_name"))


def portfolio_risk(
    spark: SparkSession, data_dir: str, min_portfolio: int = 5, n: int = 20
) -> DataFrame:
    """Short products of each company against the catalogue portfolio of the labelers it sells,
    as a percentage."""
    raw = _raw(spark, data_dir)
    E = _combinations(spark, data_dir, "package_ndc", "company_name", "status", with_products=True)
    return reports.portfolio_risk(E, staging.flatten_products(raw.products), min_portfolio, n)


def manufacturer_scorecard(
    spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """One row per company: notices, exposure, catalogue portfolio and the age of its current
    shortages."""
    raw = _raw(spark, data_dir)
    E = enrich_plan.enriched_combinations(
        raw.notices,
        raw.products,
        ["package_ndc", "company_name", "status"],
        with_products=True,
        measures=reports.notice_measures(as_of),
    )
    return reports.manufacturer_scorecard(E, staging.flatten_products(raw.products), as_of)


def brand_vs_generic(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Current shortages of branded against generic drugs: count, companies and mean days
    active."""
    return reports.brand_vs_generic(enriched(spark, data_dir), as_of)


def brand_duration(
    spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None, only_current: bool = True
) -> DataFrame:
    """Dashboard comparison of branded and generic shortages by count and mean days active."""
    return reports.brand_duration(enriched(spark, data_dir), as_of, only_current)


def brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of current shortages that are branded or generic, in percent."""
    return reports.brand_share(enriched(spark, data_dir))


def product_type_duration(
    spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Current shortages per product type with companies affected, mean and longest days
    active."""
    return reports.product_type_duration(enriched(spark, data_dir), as_of)


def product_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current shortages and companies per product type, with no date filter."""
    return reports.product_type_counts(enriched(spark, data_dir))


def package_type_breakdown(spark: SparkSession, data_dir: str, only_current: bool = True) -> DataFrame:
    """Shortages per package container type read from the package description."""
    return reports.package_type_breakdown(enriched(spark, data_dir, with_products=False), only_current)


def route_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current shortages per administration route class, with products affected."""
    return reports.route_breakdown(enriched(spark, data_dir))


def route_package_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current shortages by route class and package type together."""
    return reports.route_package_matrix(enriched(spark, data_dir))


def marketing_category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current shortages per marketing category with companies and products affected."""
    return reports.marketing_category_breakdown(enriched(spark, data_dir))


def shortage_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of headline figures: notices, companies, products and current notices."""
    return reports.shortage_overview(enriched(spark, data_dir, with_products=False))


def match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many notices resolve to a catalogue product, as counts and percentages."""
    return reports.match_rate(enriched(spark, data_dir, with_products=False))


def longest_active_shortages(
    spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None, n: int = 50
) -> DataFrame:
    """The matched current shortages active longest, with product and package details."""
    return reports.longest_active_shortages(enriched(spark, data_dir), as_of, n)


def shortage_detail(
    spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None, n: int = 50
) -> DataFrame:
    """Dashboard list of matched current shortages, longest active first, of a chosen length."""
    return reports.shortage_detail(enriched(spark, data_dir), as_of, n)


# ---------------------------------------------------------------- profiles


def rows_of_top_companies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Enriched rows of the companies with the most notices."""
    return profile.rows_of_top_companies(enriched(spark, data_dir, numbered=True), k)


def status_crosstab(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Notice counts by status for the companies with the most notices, zeros included."""
    return profile.status_crosstab(staging.flatten_notices(_raw(spark, data_dir).notices), k)


def notice_value_counts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Frequencies of every status and of the commonest categories, companies and dosage forms."""
    return profile.notice_value_counts(staging.notices_wide(_raw(spark, data_dir).notices), k)


def packages_per_product(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The products with the most package entries in the catalogue."""
    return profile.packages_per_product(staging.explode_packaging(_raw(spark, data_dir).products), n)


def duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the days from posting to last update, over all notices."""
    return profile.duration_stats(staging.flatten_notices(_raw(spark, data_dir).notices))


def product_type_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting-to-update duration statistics per product type."""
    return profile.product_type_duration_stats(enriched(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of posting-to-update durations, from a mergeable sketch."""
    return profile.approx_duration_quantiles(staging.flatten_notices(_raw(spark, data_dir).notices))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values in each column of the product catalogue."""
    return profile.null_profile(read_as_stored(spark, data_dir, "ndc_products"))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and column names of each raw table."""
    names = ["ndc_products", "shortage_notices", "feed_envelopes"]
    return profile.table_shape({name: read_as_stored(spark, data_dir, name) for name in names})


def first_enriched_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """A preview of the enriched notices with the smallest shortage ids."""
    return profile.first_enriched_rows(enriched(spark, data_dir), n)


def normalize_notice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each notice's posting and update dates parsed from their text shapes, with the days
    between."""
    return profile.normalize_notice_dates(staging.stage_notices(_raw(spark, data_dir).notices))


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company names spelled several ways that differ only in letter case."""
    return profile.company_name_variants(_raw(spark, data_dir).notices)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the four staged tables and the enriched table."""
    from scarcity.operators import stacked_counts

    raw = _raw(spark, data_dir)
    return stacked_counts(
        {
            "raw_ndc": staging.flatten_products(raw.products),
            "raw_ndc_packaging": staging.explode_packaging(raw.products),
            "raw_drug_shortages": staging.flatten_notices(raw.notices),
            "shortage_contacts": staging.contact_rows(raw.notices),
            "shortages_with_ndc": staging.flatten_notices(raw.notices),
        }
    )


# ---------------------------------------------------------------- checks


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of enriched notices that joined to a catalogue product."""
    return quality.join_coverage(enriched(spark, data_dir, with_products=False))


def missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices with a blank package code, company or status."""
    return quality.missing_keys(staging.flatten_notices(_raw(spark, data_dir).notices))


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of shortage ids that occur more than once in the enriched table."""
    return quality.duplicate_ids(enriched(spark, data_dir, with_products=False, numbered=True))


def invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices whose posting or update date text is not eight digits."""
    return quality.invalid_dates(staging.flatten_notices(_raw(spark, data_dir).notices))


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per case-insensitive status, the missing status included."""
    return quality.status_summary(staging.flatten_notices(_raw(spark, data_dir).notices))


def unmatched_sample(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The most recently numbered notices that matched no product."""
    notices = staging.flatten_notices(_raw(spark, data_dir).notices)
    return quality.unmatched_sample(enriched(spark, data_dir, with_products=False), notices, n)


def enriched_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health check: PASS when the enriched table holds rows."""
    return quality.enriched_non_empty(staging.flatten_notices(_raw(spark, data_dir).notices))


def latest_update(spark: SparkSession, data_dir: str, parsed: bool = False) -> DataFrame:
    """Freshness: the latest update date text of the notices."""
    return quality.latest_update(staging.flatten_notices(_raw(spark, data_dir).notices), parsed)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product and package codes that are null or repeated in the catalogue."""
    products = _raw(spark, data_dir).products
    return quality.key_violations(
        {
            "raw_ndc": (staging.flatten_products(products), "product_ndc"),
            "raw_ndc_packaging": (staging.explode_packaging(products), "package_ndc"),
        }
    )


def orphan_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Package entries whose product code has no catalogue product."""
    products = _raw(spark, data_dir).products
    return quality.orphan_rows(
        staging.explode_packaging(products), staging.flatten_products(products), "product_ndc"
    )


def width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged values longer than their declared column width, per table and column."""
    raw = _raw(spark, data_dir)
    return quality.width_violations(
        {
            "raw_ndc": staging.flatten_products(raw.products),
            "raw_ndc_packaging": staging.explode_packaging(raw.products),
            "raw_drug_shortages": staging.flatten_notices(raw.notices),
        }
    )


# ---------------------------------------------------------------- stored tables and pipelines


def _store(spark: SparkSession, store_root: str | None):
    from scarcity.sources.store import SnapshotStore, default_store_root

    return SnapshotStore(spark, store_root or default_store_root(spark))


def _stage(spark: SparkSession, store_root: str | None, table: str, df: DataFrame) -> DataFrame:
    """Write a staged table as a committed snapshot and return it read back."""
    from scarcity.schemas import RAW_NDC_WIDE, STAGED_TABLES

    store = _store(spark, store_root)
    kind = f"stage_{table}"
    store.publish(kind, {table: df})
    schema = STAGED_TABLES.get(table, RAW_NDC_WIDE if table == "raw_ndc_wide" else None)
    return store.read(kind, table, schema)


def csv_staging_roundtrip(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Stage the notice table as CSV files and read them back under the
    declared schema."""
    from scarcity.schemas import RAW_DRUG_SHORTAGES
    from scarcity.sources.csv_staging import read_csv, write_csv
    from scarcity.sources.store import new_snapshot_id

    store = _store(spark, store_root)
    path = f"{store.root}/csv/{new_snapshot_id()}/raw_drug_shortages"
    write_csv(staging.stage_notices(_raw(spark, data_dir).notices), path)
    return read_csv(spark, path, RAW_DRUG_SHORTAGES)


def build_enriched_shortages(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Build E, store it as the current enriched table, publish the four report
    views over it, and return it read back from the store."""
    from scarcity.plans import refresh

    raw = _raw(spark, data_dir)
    E = refresh.build_enriched(
        _store(spark, store_root),
        staging.stage_notices(raw.notices),
        staging.flatten_products(raw.products),
        staging.explode_packaging(raw.products),
    )
    refresh.publish_views(E)
    return E


def full_refresh_snapshot(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Validate the four staged tables and publish them together, or not at all."""
    from scarcity.plans import refresh

    raw = _raw(spark, data_dir)
    return refresh.full_refresh(_store(spark, store_root), raw.products, raw.notices).report


def end_to_end_refresh(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Stage, validate, publish, enrich and publish views, in order."""
    from scarcity.plans import refresh

    raw = _raw(spark, data_dir)
    return refresh.end_to_end(_store(spark, store_root), raw.products, raw.notices)


def run_quality_checks(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Run the check suite on E and store one result row per metric."""
    from scarcity.plans import refresh

    E = enriched(spark, data_dir, with_products=False, numbered=True)
    return refresh.run_quality_checks(_store(spark, store_root), E).results


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    store_root: str | None = None,
    thresholds: dict[str, quality.Limits] = quality.DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Hold the stored enriched table against thresholds; it is built first if the
    store has none. On the command line a FAIL fails the run."""
    from scarcity.plans import refresh

    store = _store(spark, store_root)
    if store.current_id(refresh.ENRICHED) is None:
        build_enriched_shortages(spark, data_dir, store.root)
    return refresh.quality_gate(store, thresholds).results


def check_published_snapshot(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Which tables and views a refresh published, and how many rows each holds, seen
    from a new session. An empty store is refreshed first."""
    from scarcity.plans import refresh
    from scarcity.sources.store import SnapshotStore

    store = _store(spark, store_root)
    if store.commits().isEmpty():
        end_to_end_refresh(spark, data_dir, store.root)
    found = refresh.published_objects(SnapshotStore(spark.newSession(), store.root))
    return spark.createDataFrame(found.collect(), found.schema)  # one row per published object


def publish_catalog_views(
    spark: SparkSession, data_dir: str, store_root: str | None = None, database: str = "scarcity"
) -> DataFrame:
    """Make the stored enriched table and the report views available to every session by SQL, and count the
    rows of each. The table is built first if the store has none."""
    from scarcity.plans import catalog, refresh

    store = _store(spark, store_root)
    if store.current_id(refresh.ENRICHED) is None:
        build_enriched_shortages(spark, data_dir, store.root)
    return catalog.catalog_rows(store, database)


def refresh_from_archives(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Unpack the landed archives of both feeds, stage and enrich their records and
    publish all tables together; returns the enriched table."""
    from scarcity.plans import archive_jobs

    return archive_jobs.refresh_from_archives(_store(spark, store_root), _raw(spark, data_dir).archives)


def shortage_change_log(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Log what each new publication of the shortage feed added, removed or gave another
    status; returns the whole log."""
    from scarcity.plans import archive_jobs

    return archive_jobs.log_shortage_changes(_store(spark, store_root), _raw(spark, data_dir).archives)


def ingest_shortage_envelopes(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Load landed shortage deliveries into typed records (see
    :mod:`scarcity.sources.envelopes`) and return every loaded record."""
    from scarcity.sources.envelopes import ingest

    result = ingest(_raw(spark, data_dir).envelopes, "shortages", _store(spark, store_root))
    return result.table("records")


def ingest_ndc_envelopes(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Load landed catalogue deliveries into typed product records."""
    from scarcity.sources.envelopes import ingest

    result = ingest(_raw(spark, data_dir).envelopes, "ndc", _store(spark, store_root))
    return result.table("records")


def _notice_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw notice table read as a stream of arriving files."""
    import os

    from scarcity.schemas import SHORTAGE_NOTICES

    path = f"{data_dir.rstrip('/')}/shortage_notices.parquet"
    local = path[len("file:"):] if path.startswith("file:") else path
    reader = spark.readStream.schema(SHORTAGE_NOTICES)
    if "://" not in local and os.path.isfile(local):
        # A single file: stream the folder, admitting only that file.
        return reader.option("pathGlobFilter", "shortage_notices.parquet").parquet(data_dir)
    return reader.parquet(path)


def stream_enrich_notices(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Enrich notices as they arrive, appending to the enriched store; returns
    the appended rows once the available notices are processed."""
    from scarcity.schemas import SHORTAGES_WITH_NDC
    from scarcity.streaming import start_enrichment

    raw = _raw(spark, data_dir)
    store = _store(spark, store_root)
    cat = enrich_plan.catalogue(staging.flatten_products(raw.products), staging.explode_packaging(raw.products))
    sink = f"{store.root}/stream/enriched"
    query = start_enrichment(_notice_stream(spark, data_dir), cat, sink, f"{store.root}/stream/_checkpoint_enriched")
    query.awaitTermination()
    fields = [f for f in SHORTAGES_WITH_NDC.fields if f.name != "shortage_id"]
    from pyspark.sql import types as T

    schema = T.StructType(fields + [T.StructField("received_at", T.TimestampType())])
    return spark.read.schema(schema).parquet(sink)


def stream_current_manufacturer_counts(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Keep current package and product counts per company up to date while
    notices stream in; returns the counts after the available notices."""
    from scarcity.streaming import start_company_counts
    from scarcity.streaming.notices import COUNTS_KIND

    raw = _raw(spark, data_dir)
    store = _store(spark, store_root)
    cat = enrich_plan.catalogue(
        staging.flatten_products(raw.products), staging.explode_packaging(raw.products), with_products=False
    )
    query = start_company_counts(
        _notice_stream(spark, data_dir), cat, store, f"{store.root}/stream/_checkpoint_counts"
    )
    query.awaitTermination()
    return store.read(COUNTS_KIND, "counts")


def monthly_shortage_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortage notices per posting month: the trend of new shortages."""
    return reports.monthly_shortage_postings(staging.flatten_notices(_raw(spark, data_dir).notices))


def company_age_bands(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Current shortages per company by how long they have been active."""
    return reports.company_age_bands(staging.flatten_notices(_raw(spark, data_dir).notices), as_of)


def notice_arrival_lag(spark: SparkSession, data_dir: str, late_after_days: int = 30) -> DataFrame:
    """How late shortage notices arrive after their update date, per month."""
    notices = _raw(spark, data_dir).notices
    return quality.notice_arrival_lag(staging.flatten_notices(notices, keep=("received_at",)), late_after_days)


def _package_catalogue(raw: RawTables, with_products: bool = False) -> DataFrame:
    """One row per package code of the raw catalogue."""
    return enrich_plan.catalogue(
        staging.flatten_products(raw.products), staging.explode_packaging(raw.products), with_products
    )


def shortage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spans during which each package was continuously reported short, with their length,
    to compare branded and generic drugs."""
    raw = _raw(spark, data_dir)
    return episodes.shortage_episodes(staging.flatten_notices(raw.notices), _package_catalogue(raw, with_products=True))


def active_shortages_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortage trend: packages short at the end of each month, with the shortages that began
    and ended in it."""
    return episodes.active_shortages_by_month(episodes.episodes(staging.flatten_notices(_raw(spark, data_dir).notices)))


def alternative_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every drug with a product currently short, the equivalent products that are not
    short and the labelers that offer them."""
    raw = _raw(spark, data_dir)
    return supply.alternative_supply(
        staging.flatten_products(raw.products), staging.flatten_notices(raw.notices), _package_catalogue(raw)
    )


def labeler_portfolio_overlap(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Products that the catalogue or its landed deliveries list under several labeler
    spellings, with the companies whose portfolio counts them."""
    listings = [staging.flatten_products(_raw(spark, data_dir).products), ingest_ndc_envelopes(spark, data_dir, store_root)]
    both = listings[0].select("product_ndc", "labeler_name").union(listings[1].select("product_ndc", "labeler_name"))
    return supply.labeler_portfolio_overlap(both, enriched(spark, data_dir))


def load_landed_files(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Append each new delivery of both feeds and keep all notices enriched as products
    arrive or change; returns every notice."""
    from scarcity.plans import landing

    return landing.load_landed_files(_store(spark, store_root), _raw(spark, data_dir).envelopes)


def enriched_notice_history(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Apply each month's publications to the stored notices; returns every version of every
    notice, under an id that stays."""
    from scarcity.plans import history

    return history.enriched_notice_history(_store(spark, store_root), _raw(spark, data_dir).archives)


def publish_dashboard(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Every figure of the dashboard from the stored enriched table, published together; the
    table is built first if the store has none."""
    from scarcity.plans import dashboard, refresh

    store = _store(spark, store_root)
    if store.current_id(refresh.ENRICHED) is None:
        build_enriched_shortages(spark, data_dir, store.root)
    return dashboard.publish_dashboard(store)


def shortage_survival(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Share of shortages still unresolved after each number of days, branded against generic
    drugs, with open shortages counted for as long as they have lasted."""
    return episodes.shortage_survival(shortage_episodes(spark, data_dir), as_of)


def package_shortage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of catalogue packages currently short by package type, route and drug type, with
    all subtotals."""
    raw = _raw(spark, data_dir)
    return supply.package_shortage_rates(staging.flatten_notices(raw.notices), _package_catalogue(raw, with_products=True))


def resolve_unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that the package codes without a catalogue package could mean."""
    from scarcity.plans import codes

    raw = _raw(spark, data_dir)
    # The codes are looked up more than once, and a copy of the catalogue for each would fill the driver.
    E = enrich_plan.enrich(staging.flatten_notices(raw.notices), _package_catalogue(raw).hint("merge"))
    return codes.resolve_unmatched_codes(E, staging.flatten_products(raw.products))


def rolling_manufacturer_exposure(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Packages and products of each company with shortages posted in the twelve months up to
    each month, from stored monthly summaries."""
    from scarcity.plans import exposure

    return exposure.rolling_exposure(
        exposure.store_summaries(_store(spark, store_root), enriched(spark, data_dir, with_products=False))
    )


def monitor_feed_drift(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Each month's missing, invalid and unmatched notices held against the months before. On
    the command line an alert in the latest month fails the run."""
    from scarcity.plans import drift

    raw = _raw(spark, data_dir)
    notices = staging.flatten_notices(raw.notices, keep=("received_at",))
    return drift.monitor(_store(spark, store_root), enrich_plan.enrich(notices, _package_catalogue(raw)))

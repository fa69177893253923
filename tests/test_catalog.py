"""Report views that any session queries by SQL."""

from collections import Counter

from scarcity import jobs
from scarcity.plans import catalog, refresh, reports
from scarcity.sources.store import SnapshotStore
from tests.fixtures import GOLDEN_NOTICES, GOLDEN_PRODUCTS, write_tables


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_a_new_session_reads_all_views_of_one_snapshot(spark, sample_dir, tmp_path, store_root):
    store, other = SnapshotStore(spark, store_root), spark.newSession()
    assert catalog.publish_to_catalog(store, "supply_views") == []
    golden = write_tables(spark, str(tmp_path / "raw"), GOLDEN_PRODUCTS, GOLDEN_NOTICES)
    for folder in (golden, sample_dir("odd")):
        jobs.build_enriched_shortages(spark, folder, store_root)
        E = refresh.stored_enriched(store)
        names = catalog.publish_to_catalog(store, "supply_views")
        assert len(names) == 5
        for name, view in reports.VIEWS.items():
            seen = other.sql(f"SELECT * FROM supply_views.{name}")
            assert seen.columns == view(E).columns
            assert rows(seen) == rows(view(E)), name
    # A run that stops after its commit leaves every view on the snapshot before.
    before = other.table("supply_views.shortages_with_ndc").count()
    jobs.build_enriched_shortages(spark, golden, store_root)
    assert other.table("supply_views.shortages_with_ndc").count() == before != 8
    plan = other.table("supply_views.current_manufacturer_risk")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(current__part" in plan


def test_views_of_an_empty_table(spark, tmp_path, store_root):
    store = SnapshotStore(spark, store_root)
    folder = write_tables(spark, str(tmp_path / "raw"), GOLDEN_PRODUCTS, GOLDEN_NOTICES)
    sid = "00000000-empty"
    refresh.write_enriched(store, sid, jobs.enriched(spark, folder, numbered=True).where("false"))
    store.commit(sid, refresh.ENRICHED, [refresh.ENRICHED_TABLE])
    assert {r["row_count"] for r in catalog.catalog_rows(store, "empty_supply").collect()} == {0}

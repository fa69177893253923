"""Checks that look at what was stored: the quality gate and the list of published objects."""

from pyspark.sql import functions as F

from scarcity import jobs
from scarcity.__main__ import reports_failure
from scarcity.plans import quality, refresh
from scarcity.sources.store import SnapshotStore
from tests.fixtures import GOLDEN_NOTICES, GOLDEN_PRODUCTS, write_tables


def results(df):
    return {r["metric"]: (r["value"], r["result"]) for r in df.collect()}


def test_gate_measures_the_stored_table(spark, tmp_path, store_root):
    folder = write_tables(spark, str(tmp_path / "raw"), GOLDEN_PRODUCTS, GOLDEN_NOTICES)
    got = results(jobs.quality_gate(spark, folder, store_root))
    assert got["total_rows"] == (8.0, "PASS")
    assert got["join_success_pct"] == (75.0, "FAIL")
    assert got["missing_company_name"] == (12.5, "FAIL")
    assert got["duplicate_shortage_ids"] == (0.0, "PASS")
    # Damage the stored table on purpose: every row gets the same id.
    store = SnapshotStore(spark, store_root)
    E = store.read(refresh.ENRICHED, refresh.ENRICHED_TABLE)
    store.publish(refresh.ENRICHED, {refresh.ENRICHED_TABLE: E.withColumn("shortage_id", F.lit(1).cast("long"))})
    damaged = jobs.quality_gate(spark, folder, store_root)
    assert results(damaged)["duplicate_shortage_ids"] == (1.0, "FAIL")
    assert reports_failure(damaged)


def test_gate_limits_are_inclusive_and_missing_values_fail(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "raw"), GOLDEN_PRODUCTS, GOLDEN_NOTICES)
    E = jobs.enriched(spark, folder, numbered=True)
    limits = {"total_rows": (8, 8), "join_success_pct": (None, None), "missing_status": (0.01, None)}
    report = quality.gate(E, limits)
    assert [r["result"] for r in report.results.orderBy("metric").collect()] == ["PASS", "FAIL", "PASS"]
    assert report.failed and not quality.gate(E, {"total_rows": (8, 8)}).failed
    empty = results(quality.gate(E.where("false")).results)
    assert empty["total_rows"] == (0.0, "FAIL") and empty["missing_status"] == (None, "FAIL")
    # A check that raises leaves the others standing.
    half = results(quality.gate(E.drop("update_date")).results)
    assert half["invalid_update_date"] == (None, "FAIL") and half["total_rows"] == (8.0, "PASS")


def test_published_objects_are_seen_from_a_new_session(spark, tmp_path, store_root):
    folder = write_tables(spark, str(tmp_path / "raw"), GOLDEN_PRODUCTS, GOLDEN_NOTICES)
    found = {r["object_name"]: (r["kind"], r["row_count"]) for r in jobs.check_published_snapshot(spark, folder, store_root).collect()}
    assert found["shortages_with_ndc"] == ("table", 8)
    assert found["raw_ndc"] == ("table", 6)
    assert len(found) == 9


def test_a_rejected_refresh_publishes_no_object(spark, tmp_path, store_root):
    too_long = [GOLDEN_NOTICES[1] | {"status": "x" * 51}]
    folder = write_tables(spark, str(tmp_path / "raw"), GOLDEN_PRODUCTS, too_long)
    assert jobs.check_published_snapshot(spark, folder, store_root).collect() == []

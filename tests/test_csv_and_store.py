"""CSV staging round trips, snapshot publishing and the refresh pipeline."""

import collections

import pytest
from pyspark.sql import functions as F

from scarcity import jobs
from scarcity.plans import refresh, staging
from scarcity.plans.quality import DEFAULT_CHECKS, run_checks
from scarcity.schemas import RAW_DRUG_SHORTAGES
from scarcity.sources.csv_staging import read_csv, write_csv
from scarcity.sources.raw import RawTables
from scarcity.sources.store import SnapshotStore
from tests.fixtures import GOLDEN_NOTICES, GOLDEN_PRODUCTS, notice, product, write_tables

AWKWARD = [
    "a, b", 'say "hi"', "two\nlines", "00012", " lead", "trail ", "Acmé Ünïcode", "\\back", "", None, '"', ",",
]


def test_csv_round_trip_keeps_awkward_values(spark, tmp_path):
    rows = [(i + 1, v, v, None, None, None, None, None, v, None) for i, v in enumerate(AWKWARD)]
    df = spark.createDataFrame(rows, RAW_DRUG_SHORTAGES)
    write_csv(df, str(tmp_path / "t"))
    back = read_csv(spark, str(tmp_path / "t"), RAW_DRUG_SHORTAGES)
    want = collections.Counter(tuple(None if x == "" else x for x in r) for r in rows)
    assert collections.Counter(tuple(r) for r in back.collect()) == want


def test_csv_round_trip_of_empty_table(spark, tmp_path):
    write_csv(spark.createDataFrame([], RAW_DRUG_SHORTAGES), str(tmp_path / "e"))
    assert read_csv(spark, str(tmp_path / "e"), RAW_DRUG_SHORTAGES).count() == 0
    files = [p for p in (tmp_path / "e").iterdir() if p.name.endswith(".csv")]
    first_lines = {p.read_text().splitlines()[0].replace('"', "") for p in files}
    assert first_lines == {",".join(RAW_DRUG_SHORTAGES.fieldNames())}


def test_csv_job_equals_staged_notices(spark, sample_dir, store_root):
    folder = sample_dir("odd")
    back = jobs.csv_staging_roundtrip(spark, folder, store_root)
    staged = staging.stage_notices(RawTables(spark, folder).notices)
    assert collections.Counter(map(tuple, back.collect())) == collections.Counter(map(tuple, staged.collect()))


@pytest.fixture()
def clean(spark, tmp_path):
    return write_tables(spark, str(tmp_path / "clean"), GOLDEN_PRODUCTS, GOLDEN_NOTICES)


@pytest.fixture()
def dirty(spark, tmp_path):
    # Made-up rows: a repeated product code, a long presentation text (which has no
    # width, so it breaks no rule) and a status over its width.
    products = GOLDEN_PRODUCTS + [product("0001-0001", "Acme", "Alphex", "NDA", ["ORAL"], "RX", [], start="20200101")]
    notices = GOLDEN_NOTICES + [
        notice("0001-0001-01", "x", "Acme", "Current", None, None, presentation="p" * 101),
        notice("0001-0001-01", "x", "Acme", "s" * 51, None, None),
    ]
    return write_tables(spark, str(tmp_path / "dirty"), products, notices)


def test_refresh_publishes_all_four_tables_together(spark, clean, store_root):
    store = SnapshotStore(spark, store_root)
    raw = RawTables(spark, clean)
    out = refresh.full_refresh(store, raw.products, raw.notices)
    assert out.published
    assert {r["table_name"]: r["violations"] for r in out.report.collect()} == {
        "raw_ndc": 0, "raw_ndc_packaging": 0, "raw_drug_shortages": 0, "shortage_contacts": 0
    }
    assert store.read(refresh.STAGED, "raw_drug_shortages").count() == 8


def test_rejected_load_keeps_the_previous_snapshot(spark, clean, dirty, store_root):
    store = SnapshotStore(spark, store_root)
    good = RawTables(spark, clean)
    first = refresh.full_refresh(store, good.products, good.notices)
    bad = RawTables(spark, dirty)
    second = refresh.full_refresh(store, bad.products, bad.notices)
    assert not second.published
    report = {r["table_name"]: r["violations"] for r in second.report.collect()}
    assert report["raw_drug_shortages"] == 1 and report["raw_ndc"] == 0
    assert store.current_id(refresh.STAGED) == first.snapshot_id
    assert store.read(refresh.STAGED, "raw_drug_shortages").count() == 8


def test_end_to_end_runs_in_order_and_reruns_the_same(spark, clean, store_root):
    first = jobs.end_to_end_refresh(spark, clean, store_root)
    steps = [(r["step"], r["outcome"], r["row_count"]) for r in first.collect()]
    assert steps == [
        ("stage_products", "done", 6), ("stage_packages", "done", 5), ("stage_notices", "done", 8),
        ("stage_contacts", "done", 0), ("validate", "done", 0), ("publish", "done", None),
        ("enrich", "done", 8), ("publish_views", "done", None),
    ]
    store = SnapshotStore(spark, store_root)
    e1 = sorted(map(tuple, store.read(refresh.ENRICHED, refresh.ENRICHED_TABLE).collect()), key=repr)
    again = jobs.end_to_end_refresh(spark, clean, store_root)
    assert [tuple(r) for r in again.collect()] == steps
    e2 = sorted(map(tuple, store.read(refresh.ENRICHED, refresh.ENRICHED_TABLE).collect()), key=repr)
    assert e1 == e2
    assert spark.table("multi_package_shortages").count() == 1


def test_end_to_end_stops_at_failed_validation(spark, dirty, store_root):
    steps = {r["step"]: (r["outcome"], r["row_count"]) for r in jobs.end_to_end_refresh(spark, dirty, store_root).collect()}
    assert steps["validate"] == ("failed", 1)
    assert all(steps[s] == ("skipped", None) for s in ["publish", "enrich", "publish_views"])
    assert SnapshotStore(spark, store_root).current_id(refresh.STAGED) is None


def test_an_interrupted_snapshot_is_invisible(spark, clean, store_root):
    store = SnapshotStore(spark, store_root)
    raw = RawTables(spark, clean)
    store.write("00000000T000000000000-stopped", "raw_ndc", staging.flatten_products(raw.products))
    assert store.current_id(refresh.STAGED) is None
    out = refresh.full_refresh(store, raw.products, raw.notices)
    assert store.current_id(refresh.STAGED) == out.snapshot_id


def test_checks_continue_past_a_failing_check(spark, clean):
    E = jobs.enriched(spark, clean, numbered=True)

    def broken(df):
        return df.select(F.assert_true(F.lit(False), "made-up failure\nsecond line").alias("metric"))

    report = run_checks(E, {"broken": broken, "duplicate_ids": DEFAULT_CHECKS["duplicate_ids"]})
    rows = {r["metric"]: r for r in report.results.collect()}
    assert report.failed
    assert rows["broken"]["value"] is None and "made-up failure\nsecond line" in rows["broken"]["error"]
    assert rows["duplicate_shortage_ids"]["value"] == "0"


def test_quality_job_stores_every_metric(spark, clean, store_root):
    got = {r["metric"]: (r["value"], r["result"], r["error"]) for r in jobs.run_quality_checks(spark, clean, store_root).collect()}
    assert got["join_success_pct"] == ("75.00", None, None)
    assert got["shortages_with_ndc_status"] == ("PASS", "PASS", None)
    assert got["latest_update_date"] == ("20240130", None, None)
    assert got["total_rows"] == ("8", None, None)
    assert len(got) == 12

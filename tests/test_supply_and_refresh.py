"""Shared portfolios, and refreshes of catalogues with repeated codes, on made-up rows."""

from scarcity import jobs
from scarcity.plans import enrich as enrich_plan
from scarcity.plans import refresh
from scarcity.sources.store import SnapshotStore
from tests.fixtures import notice, product, rows, write_tables

PRODUCTS = [
    product("0001-0001", "Acme", None, "NDA", ["ORAL"], "RX", [("0001-0001-01", "B VIAL")], start="20200101"),
    product("0001-0001", "ACME", None, "NDA", ["ORAL"], "RX", [("0001-0001-01", "A BOTTLE")], start="20210101"),
    product("0001-0002", "Borel", None, "NDA", ["ORAL"], "RX", [("0001-0002-01", "1 KIT")]),
]
# The repeated package has its smaller description on the later product record.
PRODUCTS[0]["packaging"][0]["marketing_start_date"] = "20200101"
PRODUCTS[1]["packaging"][0]["marketing_start_date"] = "20210101"
NOTICES = [
    notice("0001-0001-01", "alphacillin", "acme pharma", "Current", "20240101", "20240111"),
    notice("0001-0001-01", "alphacillin", "Acme Pharma", "current", "20240101", "20240112"),
    notice("0001-0002-01", "betamol", "Corvo", "Current", "20240101", "20240111"),
]


def test_products_under_several_labeler_spellings(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "raw"), PRODUCTS, NOTICES)
    got = jobs.labeler_portfolio_overlap(spark, folder, str(tmp_path / "store"))
    assert rows(got) == [("0001-0001", ["ACME", "Acme"], ["Acme Pharma"])]


def test_refresh_stages_every_record_and_enriches_as_the_single_job_does(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "raw"), PRODUCTS, NOTICES)
    store = SnapshotStore(spark, str(tmp_path / "run"))
    steps = {r["step"]: (r["outcome"], r["row_count"]) for r in jobs.end_to_end_refresh(spark, folder, store.root).collect()}
    assert steps["stage_products"] == ("done", 3) and steps["stage_packages"] == ("done", 3)
    assert steps["publish_views"] == ("done", None)
    assert store.read(refresh.STAGED, "raw_ndc").count() == 2
    alone = jobs.build_enriched_shortages(spark, folder, str(tmp_path / "alone"))
    assert rows(store.read(refresh.ENRICHED, refresh.ENRICHED_TABLE)) == rows(alone)
    assert {r["package_description"] for r in alone.collect()} == {"A BOTTLE", "1 KIT"}


def test_a_failing_step_publishes_nothing(spark, tmp_path, monkeypatch):
    folder = write_tables(spark, str(tmp_path / "raw"), PRODUCTS, NOTICES)
    store = SnapshotStore(spark, str(tmp_path / "run"))

    def broken(*_):
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(enrich_plan, "enrich", broken)
    steps = {r["step"]: r["outcome"] for r in jobs.end_to_end_refresh(spark, folder, store.root).collect()}
    assert (steps["publish"], steps["enrich"], steps["publish_views"]) == ("done", "failed", "skipped")
    assert store.current_id(refresh.STAGED) is None and store.current_id(refresh.ENRICHED) is None


def test_unmatched_codes_are_looked_up_without_copying_the_catalogue_to_every_worker(spark, tmp_path):
    products = [
        product("0011-0001", "Acme", None, "NDA", ["ORAL"], "RX", [("0011-0001-01", "1 KIT")], generic="Alpha"),
        product("0011-0002", "Acme", None, "NDA", ["ORAL"], "RX", [("0011-0002-01", "1 KIT")], generic="Beta"),
    ]
    notices = [
        notice("00011000109", "alpha citrate", "Acme", "Current", "20240101", "20240111"),
        notice("00011000109", None, "Acme", "Current", "20240101", "20240112"),
        notice("0011-0020-01", "beta", "Acme", "Current", "20240101", "20240111"),
        notice("0011-0001-01", "alpha", "Acme", "Current", "20240101", "20240111"),
    ]
    found = jobs.resolve_unmatched_codes(spark, write_tables(spark, str(tmp_path / "raw"), products, notices))
    assert rows(found) == [("00011000109", "0011-0001", 0, True, 2), ("0011-0020-01", "0011-0002", 1, True, 1)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()

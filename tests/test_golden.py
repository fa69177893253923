"""The eight-notice example, checked against values derived by hand."""

import pytest

from scarcity import jobs
from tests.fixtures import GOLDEN_AS_OF, GOLDEN_NOTICES, GOLDEN_PRODUCTS, rows, write_tables

AS_OF = GOLDEN_AS_OF


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")), GOLDEN_PRODUCTS, GOLDEN_NOTICES)


def test_enriched_rows_are_numbered_in_notice_order(spark, golden, tmp_path):
    E = jobs.build_enriched_shortages(spark, golden, str(tmp_path / "store"))
    got = [(r.shortage_id, r.package_ndc, r.status) for r in E.orderBy("shortage_id").collect()]
    assert [g[0] for g in got] == list(range(1, 9))
    assert [g[1] for g in got] == [
        None, "0001-0001-01", "0001-0001-02", "0001-0002-01", "0001-0003-01",
        "0002-0001-01", "0002-0001-01", "9999-9999-99",
    ]
    assert got[5][2] == "Current" and got[6][2] == "Resolved"
    assert spark.table("current_manufacturer_risk").count() == 3


def test_join_coverage(spark, golden):
    assert rows(jobs.join_coverage(spark, golden)) == [("ndc_join_coverage", 8, 6, 2, 75.0)]


def test_multi_package_shortages(spark, golden):
    assert rows(jobs.multi_package_shortages(spark, golden)) == [("0001-0001", "alphacillin", "Acme", 2)]


def test_current_manufacturer_risk(spark, golden):
    assert rows(jobs.current_manufacturer_risk(spark, golden)) == [
        ("Acme", 4, 3), ("Borel", 1, 1), ("Corvo", 1, 0)
    ]


def test_brand_vs_generic(spark, golden):
    assert rows(jobs.brand_vs_generic(spark, golden, AS_OF)) == [
        ("Branded Drug", 3, 2, 34.0), ("Generic/Unbranded", 3, 2, None)
    ]


def test_brand_duration(spark, golden):
    assert rows(jobs.brand_duration(spark, golden, AS_OF)) == [
        ("Branded", 3, 33.7), ("Generic/Unbranded", 3, 20.0)
    ]
    all_status = dict((r[0], r[1:]) for r in rows(jobs.brand_duration(spark, golden, AS_OF, only_current=False)))
    assert all_status["Branded"] == (4, 124.0)


def test_brand_share(spark, golden):
    assert rows(jobs.brand_share(spark, golden)) == [("Branded Drug", 3, 50.0), ("Generic/Unbranded", 3, 50.0)]


def test_product_type_duration(spark, golden):
    assert rows(jobs.product_type_duration(spark, golden, AS_OF)) == [
        ("OTC", 1, 1, None, None), ("RX", 4, 2, 34.0, 60)
    ]


def test_package_type_breakdown(spark, golden):
    assert rows(jobs.package_type_breakdown(spark, golden)) == sorted(
        [(t, 1, 1) for t in ["Bottle", "Blister Pack", "Vial", "Kit", "Other/Unknown"]], key=repr
    )


def test_route_breakdown(spark, golden):
    assert rows(jobs.route_breakdown(spark, golden)) == [
        ("Inhalation", 1, 1), ("Intravenous", 2, 2), ("Oral", 2, 1)
    ]


def test_marketing_category_breakdown(spark, golden):
    assert rows(jobs.marketing_category_breakdown(spark, golden)) == [("ANDA", 2, 1, 2), ("NDA", 3, 2, 2)]


def test_shortage_overview(spark, golden):
    assert rows(jobs.shortage_overview(spark, golden)) == [(8, 3, 4, 6)]


def test_duration_stats(spark, golden):
    (r,) = jobs.duration_stats(spark, golden).collect()
    assert r["count"] == 6 and r["min"] == 5 and r["max"] == 59
    assert r["mean"] == pytest.approx(21.8333, abs=1e-4)
    assert r["std"] == pytest.approx(20.3511, abs=1e-4)
    assert (r["p25"], r["p50"], r["p75"]) == (8.5, 14.5, 27.25)


def test_portfolio_risk(spark, golden):
    assert rows(jobs.portfolio_risk(spark, golden)) == [("Acme", 3, 5, 60.0)]


def test_missing_keys(spark, golden):
    assert rows(jobs.missing_keys(spark, golden)) == [
        ("missing_company_name", 1), ("missing_package_ndc", 1), ("missing_status", 0)
    ]


def test_invalid_dates(spark, golden):
    assert rows(jobs.invalid_dates(spark, golden)) == [
        ("invalid_initial_posting_date", 2), ("invalid_update_date", 1)
    ]


def test_latest_update(spark, golden):
    assert rows(jobs.latest_update(spark, golden)) == [("latest_update_date", "20240130")]
    assert rows(jobs.latest_update(spark, golden, parsed=True)) == [("latest_update_date", "20240130")]


def test_longest_active_orders_unparsed_last(spark, golden):
    got = jobs.longest_active_shortages(spark, golden, AS_OF).collect()
    assert [r["days_active"] for r in got] == [60, 30, 11, None, None]
    assert got[-2]["generic_name"] == "betamol"


def test_notice_arrival_lag(spark, golden):
    # Every golden notice arrives on 2024-02-01 (UTC).
    assert rows(jobs.notice_arrival_lag(spark, golden)) == sorted(
        [("2024-01", 5, 1, 20.0, 31), ("2023-03", 1, 1, 100.0, 337), (None, 2, 0, None, None)], key=repr
    )


def test_company_age_bands(spark, golden):
    got = rows(jobs.company_age_bands(spark, golden, AS_OF))
    assert got == sorted(
        [("Acme", "under 90 days", 2), ("Acme", "unknown", 2), ("Borel", "under 90 days", 1), ("Corvo", "unknown", 1)],
        key=repr,
    )

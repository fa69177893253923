"""Naming, grouping and tie rules on small made-up tables."""

import pytest

from scarcity import jobs
from tests.fixtures import notice, product, rows, write_tables

# Made-up catalogue and notices exercising case, accents, trailing spaces,
# ties and repeated notices.
PRODUCTS = [
    product("0100-0001", "Acme", "Brandy", "NDA", ["ORAL"], "RX",
            [("0100-0001-01", "1 VIAL in 1 CARTON"), ("0100-0001-02", "1 BOTTLE")]),
    product("0100-0002", "acme", None, "ANDA", ["CONJUNCTIVAL"], "RX", [("0100-0002-01", "1 KIT")]),
    product("0200-0001", "Borel", None, "ANDA", ["TOPICAL"], "OTC", [("0200-0001-01", "1 TUBE")]),
]
NOTICES = [
    notice("0100-0001-01", "Drugol", "Acme", "Current", "20240101", "20240102"),
    notice("0100-0001-02", "drugol", "ACME", "current", "20240101", "20240102"),
    notice("0100-0001-02", "DRUGOL", None, "Current", "20231201", "20240102"),
    notice("0100-0002-01", "other", "Acmé", "CURRENT", "20240101", None),
    notice("0200-0001-01", "tubex", "Acme ", "Current ", "20240101", None),
    notice("0200-0001-01", "tubex", "Borel", "Current", "20240101", None),
    notice("0200-0001-01", "tubex", "Borel", "Current", "20240101", None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("semantics")), PRODUCTS, NOTICES)


def test_company_groups_fold_case_only(spark, folder):
    got = rows(jobs.current_manufacturer_risk(spark, folder))
    # "Acme" and "ACME" fold together and show the smaller spelling; "Acmé"
    # (accent) stays apart; "Acme " is not current ("Current " has a space).
    assert got == [("ACME", 2, 1), ("Acmé", 1, 1), ("Borel", 1, 1)]


def test_ties_at_the_limit_break_on_the_name(spark, folder):
    got = [tuple(r) for r in jobs.top_manufacturers(spark, folder, n=2).collect()]
    assert got == [("ACME", 2, 1), ("Acmé", 1, 1)]


def test_identical_notices_stay_and_count_twice(spark, folder):
    overview = rows(jobs.shortage_overview(spark, folder))
    assert overview == [(7, 4, 3, 6)]
    ids = [r["shortage_id"] for r in jobs.flatten_shortage_notices(spark, folder).collect()]
    assert sorted(ids) == list(range(1, 8))


def test_first_company_skips_notices_without_one(spark, folder):
    got = rows(jobs.multi_package_by_product(spark, folder))
    # The group's notices in id order: package -01 (Acme), then -02 (null
    # company, sorted first among -02 rows), then -02 (ACME): Acme comes first.
    assert got == [("0100-0001", "DRUGOL", 2, "Acme")]


def test_rule_order_for_packages_and_routes(spark, folder):
    packages = dict((r[0], r[1]) for r in rows(jobs.package_type_breakdown(spark, folder, only_current=False)))
    assert packages == {"Vial": 1, "Bottle": 2, "Kit": 1, "Other/Unknown": 3}
    routes = dict((r[0], r[1]) for r in rows(jobs.route_breakdown(spark, folder)))
    assert routes == {"Oral": 3, "Intravenous": 1, "Topical": 2}


def test_durations_up_to_placeholder_dates(spark):
    """Squares of such durations sum up to more than 64 bits."""
    from scarcity.plans import profile

    notices = spark.range(1_500_000).selectExpr("'20200101' AS initial_posting_date", "'99991231' AS update_date")
    (row,) = profile.duration_stats(notices).collect()
    assert row["std"] == 0 and row["mean"] == row["max"] == 2914634

"""Properties of the enriched table on random made-up tables, checked against
a plain-Python reading of the same rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from scarcity import jobs
from tests.fixtures import notice, product, write_tables

CODES = ["0001-0001", "0001-0002", "0002-0001"]
PACKAGES = [c + s for c in CODES for s in ["-01", "-02"]] + ["9999-9999-99", None]
COMPANIES = ["Acme", "ACME", "Acmé", "Acme ", "Borel", None, " "]
STATUSES = ["Current", "current", "Resolved", "Current ", None]
LABELERS = ["Acme", "acme", "Borel"]

product_rows = st.lists(
    st.tuples(st.sampled_from(CODES), st.sampled_from(LABELERS),
              st.lists(st.sampled_from(["-01", "-02"]), max_size=2),
              st.sampled_from([None, "20200101", "20190101"])),
    max_size=6,
)
notice_rows = st.lists(
    st.tuples(st.sampled_from(PACKAGES), st.sampled_from(COMPANIES), st.sampled_from(STATUSES)),
    max_size=25,
)


def _catalogue(products):
    """package -> product code of the package entry kept (smallest by product
    code, description, start date; nulls last)."""
    entries = {}
    for code, _, suffixes, _ in products:
        for s in suffixes:
            entries.setdefault(code + s, []).append(code)
    return {pkg: min(codes) for pkg, codes in entries.items()}


def _risk(products, notices):
    cat = _catalogue(products)
    groups = {}
    for pkg, company, status in notices:
        if company is None:
            continue
        g = groups.setdefault(company.lower(), {"names": set(), "pk": set(), "pr": set(), "cur": set()})
        g["names"].add(company)
        if pkg is not None:
            g["pk"].add(pkg)
            if status is not None and status.lower() == "current":
                g["cur"].add(pkg)
        if pkg in cat:
            g["pr"].add(cat[pkg])
    return sorted((min(g["names"]), len(g["pk"]), len(g["pr"]), len(g["cur"])) for g in groups.values())


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(product_rows, notice_rows)
def test_enriched_rows_and_company_exposure(spark, tmp_path_factory, products, notices):
    folder = str(tmp_path_factory.mktemp("random"))
    write_tables(
        spark,
        folder,
        [product(code, lab, None, "NDA", ["ORAL"], "RX", [(code + s, "1 VIAL") for s in sfx], start=start)
         for code, lab, sfx, start in products],
        [notice(pkg, "drug", company, status, "20240101", "20240102") for pkg, company, status in notices],
    )
    E = jobs.enriched(spark, folder, numbered=True).collect()
    assert sorted(r["shortage_id"] for r in E) == list(range(1, len(notices) + 1))
    matched = sum(1 for r in E if r["product_ndc"] is not None)
    cat = _catalogue(products)
    assert matched == sum(1 for pkg, _, _ in notices if pkg in cat)
    got = sorted(tuple(r) for r in jobs.manufacturer_risk_analysis(spark, folder).collect())
    assert got == _risk(products, notices)

"""Incremental loading, the month-by-month history, the dashboard and the monthly summaries, on small tables
made up for the tests."""

import datetime as dt
import io
import json
import tracemalloc

import pytest
from pyspark.sql import functions as F

from scarcity.plans import dashboard, drift, exposure, refresh
from scarcity.sources.store import SnapshotStore
from tests.fixtures import rows

NIGHT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def delivery(envelope_id, feed, *found, hour=0, file=None, text=None):
    payload = text or json.dumps({"results": found})
    return envelope_id, feed, file or f"{envelope_id}.json", NIGHT + dt.timedelta(hours=hour), payload


def product(code, labeler, *packages):
    entries = [{"package_ndc": p, "description": d} for p, d in packages]
    return {"product_ndc": code, "labeler_name": labeler, "brand_name": "", "packaging": entries}
# (delivery, record, package, product, description, labeler)
LOADED = [
    (1, 0, "p1", "a", "new", "Second"),
    (1, 1, "p2", "b", None, "B"),
    (1, 2, None, None, None, None),
    (1, 3, "p1", "a", "new", "Second"),
    (7, 0, "p3", "a", None, "Second"),
    (7, 1, "p4", None, None, None),
]
JAN, FEB, MAR, APR = (dt.date(2024, month, 1) for month in range(1, 5))
SPANS = [
    ("p1", "Current", "L1", JAN, APR),
    ("p1", "Current", "L2", APR, None),
    ("p2", "Current", None, JAN, FEB),
    ("p2", "Current", None, APR, None),
    ("p3", "Current", None, FEB, APR),
]


def spans(found):
    return rows(found.select("package_ndc", "status", "manufacturer", "valid_from", "valid_to"))


def ids(found):
    return {r["package_ndc"]: r["notice_id"] for r in found.collect()}


def test_the_dashboard_equals_the_single_reports(spark, sample_dir, store_root):
    from scarcity import jobs

    folder = sample_dir("odd")
    found = {tuple(r)[:3]: r["value"] for r in jobs.publish_dashboard(spark, folder, store_root).collect()}
    want = {}
    E = jobs.enriched(spark, folder).cache()
    for name in {key[0] for key in found}:
        report = getattr(dashboard.reports, name)
        for r in report(E, n=15).collect() if name == "top_manufacturers" else report(E).collect():
            label = next((v for v in r if isinstance(v, str)), "all")
            want |= {(name, label, c): None if v is None else float(v) for c, v in r.asDict().items() if not isinstance(v, str)}
    E.unpersist()
    assert len({key[0] for key in found}) == 10 and found == want
    # The figures come from one reading of E, and reports on current notices skip all other files.
    store = SnapshotStore(spark, store_root)
    plan = dashboard.cells(refresh.stored_enriched(store))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    plan = dashboard.stored_report(store, "brand_vs_generic")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(current__part" in plan
    assert spark.read.option("header", True).csv(store.table_path(store.current_id("dashboard"), "shortage_detail_csv")).count() == 50


def test_summaries_of_months_merge(spark, sample_dir, store_root):
    from scarcity import jobs
    from scarcity.functions import DURATION_FORMATS, fold_case, parse_date

    folder = sample_dir("sf0.01")
    found = jobs.rolling_manufacturer_exposure(spark, folder, store_root).toPandas()
    posted = F.trunc(parse_date("initial_posting_date", DURATION_FORMATS), "month").alias("month")
    E = jobs.enriched(spark, folder, with_products=False)
    E = E.select("company_name", fold_case("company_name").alias("key"), posted, "package_ndc", "product_ndc").toPandas()
    E = E[E["key"].notna() & E["month"].notna()]
    latest, close = E["month"].max(), []
    names, want = E.groupby("key")["company_name"].min(), {}
    for (key, month), part in E.groupby(["key", "month"]):
        for ahead in range(12):
            years, place = divmod(month.month - 1 + ahead, 12)
            end = dt.date(month.year + years, place + 1, 1)
            if end <= latest:
                seen = want.setdefault((names[key], end), (set(), set()))
                seen[0].update(part["package_ndc"].dropna())
                seen[1].update(part["product_ndc"].dropna())
    assert set(zip(found["company_name"], found["month"])) == set(want) and len(found) == len(want)
    for name, month, packages, products in found.itertuples(index=False):
        for got, exact in zip((packages, products), map(len, want[name, month])):
            assert exact or not got
            close.append(abs(got - exact) <= 0.05 * exact)
    assert sum(close) >= 0.95 * len(close)
    summaries = SnapshotStore(spark, store_root).read(exposure.KIND, "months")
    year = exposure.exposure_between(summaries, dt.date(latest.year - 1, latest.month, 15), latest).toPandas()
    assert len(year) and year["affected_packages"].max() > 0


def test_a_jump_is_reported_and_usual_variation_is_not(spark, store_root):
    store = SnapshotStore(spark, store_root)

    def notices(months, faulty):
        found = [
            (dt.datetime(2024, m, 15, tzinfo=dt.timezone.utc), " " if i < faulty(m) else "p", "c", "s", "20240101", None, "x")
            for m in months for i in range(100)
        ]
        return spark.createDataFrame(
            found, "received_at timestamp, package_ndc string, company_name string, status string, "
            "initial_posting_date string, update_date string, product_ndc string"
        )

    usual = notices(range(1, 10), lambda m: 2 + m % 3)
    assert drift.monitor(store, usual).where("result = 'ALERT'").count() == 0
    # Months in the history are not measured again.
    judged = drift.monitor(store, notices(range(1, 11), lambda m: 30)).where("metric = 'missing_package_ndc'").orderBy("month").collect()
    assert [r["result"] for r in judged] == ["NO HISTORY"] * 6 + ["OK"] * 3 + ["ALERT"]
    assert (judged[-1]["value"], judged[-1]["baseline"], judged[-1]["deviation"]) == (30.0, 3.0, 1.0)

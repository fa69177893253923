"""Approximate queries against exact answers, and the shape of the plans."""


import pytest
from pyspark.sql import functions as F

from scarcity import jobs
from scarcity.plans import profile, staging
from scarcity.sources.raw import RawTables


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_approx_exposure_within_five_percent(spark, sample_dir, sample):
    folder = sample_dir(sample)
    exact = {r["company_name"]: r for r in jobs.manufacturer_risk_analysis(spark, folder).collect()}
    approx = {r["company_name"]: r for r in jobs.approx_manufacturer_exposure(spark, folder).collect()}
    assert set(exact) == set(approx)
    cols = ["affected_packages", "affected_products", "current_shortage_packages"]
    close = 0
    for name, e in exact.items():
        a = approx[name]
        for c in cols:
            if e[c] == 0:
                assert a[c] == 0
        close += all(abs(a[c] - e[c]) <= 0.05 * e[c] for c in cols)
    assert close >= 0.95 * len(exact)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_approx_quantiles_within_one_percent_of_rank(spark, sample_dir, sample):
    folder = sample_dir(sample)
    durations = sorted(
        r[0]
        for r in profile._durations(staging.flatten_notices(RawTables(spark, folder).notices))
        .where(F.col("_duration").isNotNull())
        .select("_duration")
        .collect()
    )
    (got,) = jobs.approx_duration_quantiles(spark, folder).collect()
    n = len(durations)
    assert got["count"] == n
    for name, q in [("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9), ("p99", 0.99)]:
        value = got[name]
        ranks = [i + 1 for i, d in enumerate(durations) if d == value]
        assert ranks, name
        assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, name


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_report_plans(spark, sample_dir):
    folder = sample_dir("sf0.01")
    for name in ["top_manufacturers", "portfolio_risk", "brand_vs_generic", "duration_stats", "status_crosstab"]:
        plan = _plan(getattr(jobs, name)(spark, folder))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_enriched_table_has_no_single_partition_window(spark, sample_dir):
    plan = _plan(jobs.enriched(spark, sample_dir("sf0.01"), numbered=True))
    lines = plan.splitlines()
    single = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    # The one single-partition step orders the per-partition row counts (one
    # row per partition), never the notices themselves.
    assert len(single) == 1
    assert "output=[_part" in lines[single[0] + 1]


def test_report_filters_and_columns_reach_the_scan(spark, sample_dir):
    df = jobs.current_manufacturer_risk(spark, sample_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    notice_scan = [line for line in plan.splitlines() if "shortage_notices" in line]
    assert notice_scan and all(
        "ReadSchema: struct<package_ndc:string,company_name:string,status:string>" in line for line in notice_scan
    )


def test_portfolio_counts_a_product_shared_by_two_labelers_once(spark):
    from scarcity.plans.reports import company_portfolios

    # Made-up catalogue: P2 is listed under two labeler spellings that fold to
    # different keys ("acme" and "acme "); P3 belongs to another labeler.
    products = spark.createDataFrame(
        [("P1", "Acme"), ("P2", "Acme"), ("P2", "Acme "), ("P3", "Borel"), ("P4", None)],
        "product_ndc string, labeler_name string",
    )
    rows = spark.createDataFrame(
        [("x", "Acme"), ("x", "ACME "), ("y", "Acme "), ("z", "Borel"), ("z", "Nobody"), ("w", None)],
        "_company_key string, manufacturer string",
    )
    got = {r[0]: r[1] for r in company_portfolios(rows, products).collect()}
    assert got == {"x": 2, "y": 1, "z": 1}


def test_plan_audit_of_every_read_only_job(spark, sample_dir):
    import inspect

    folder = sample_dir("sf0.001")
    allowed_products = set()
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_") or name == "enriched":
            continue
        if "store_root" in inspect.signature(fn).parameters:
            continue
        plan = _plan(fn(spark, folder))
        assert "PythonUDF" not in plan and "EvalPython" not in plan, name
        if name not in allowed_products:
            assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name

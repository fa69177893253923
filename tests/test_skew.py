"""Correct results when one key holds a third of all rows (made-up tables)."""

from pyspark.sql import functions as F

from scarcity import jobs
from tests.fixtures import notice, product, write_tables

N = 6000


def test_hot_package_null_package_and_hot_company(spark, tmp_path):
    products = [product(f"0{i:03d}-0001", f"Lab {i % 7}", None, "NDA", ["ORAL"], "RX",
                        [(f"0{i:03d}-0001-0{j}", "1 VIAL") for j in range(1, 3)]) for i in range(50)]
    notices = []
    for i in range(N):
        if i % 3 == 0:
            pkg = "0000-0001-01"          # a third of all notices on one package
        elif i % 3 == 1:
            pkg = None                    # a third with no package code
        else:
            pkg = f"0{1 + i % 49:03d}-0001-0{1 + i % 2}"
        company = "Hot Co" if i % 2 == 0 else f"Co {i % 11}"
        notices.append(notice(pkg, "drug", company, "Current" if i % 4 else "Resolved", "20240101", None))
    folder = write_tables(spark, str(tmp_path / "skew"), products, notices)

    E = jobs.enriched(spark, folder, numbered=True)
    got_ids = E.agg(F.count(F.lit(1)), F.min("shortage_id"), F.max("shortage_id"), F.count_distinct("shortage_id")).first()
    assert tuple(got_ids) == (N, 1, N, N)
    assert E.where(F.col("package_ndc") == "0000-0001-01").where(F.col("product_ndc") == "0000-0001").count() == N // 3

    direct = (
        jobs.enriched(spark, folder).where(F.col("company_name").isNotNull())
        .groupBy(F.lower("company_name").alias("k"))
        .agg(F.min("company_name").alias("company_name"), F.count_distinct("package_ndc").alias("p"),
             F.count_distinct("product_ndc").alias("q"),
             F.count_distinct(F.when(F.lower("status") == "current", F.col("package_ndc"))).alias("c"))
        .select("company_name", "p", "q", "c")
    )
    got = jobs.manufacturer_risk_analysis(spark, folder)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, direct.collect()))

"""Results do not depend on how many partitions Spark uses."""

import collections

import pytest

from scarcity import jobs

QUERIES = ["flatten_shortage_notices", "current_manufacturer_risk", "multi_package_by_product",
           "portfolio_risk", "status_crosstab", "notice_value_counts", "duration_stats", "unmatched_sample"]


@pytest.fixture()
def partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    yield lambda n: spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("name", QUERIES)
def test_same_result_for_any_partition_count(spark, sample_dir, partitions, name, tmp_path):
    folder = sample_dir("odd")
    results = []
    for n in [1, 3, 17]:
        partitions(n)
        fn = getattr(jobs, name)
        kwargs = {"store_root": str(tmp_path / f"s{n}")} if name == "flatten_shortage_notices" else {}
        results.append(collections.Counter(map(tuple, fn(spark, folder, **kwargs).collect())))
    assert results[0] == results[1] == results[2]

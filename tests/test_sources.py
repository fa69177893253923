"""Landed files, archives, empty tables, appends and the catalog check."""

import json
import zipfile

import pytest
from pyspark.sql import functions as F

from scarcity.functions import fold_case
from scarcity.plans.quality import objects_present
from scarcity.schemas import STAGED_TABLES
from scarcity.sources.landed import  read_zipped_json
from scarcity.sources.store import SnapshotStore, append_table, create_tables

# Made-up shortage records for the landed files.
RECORDS = [{"package_ndc": "0001-0001-01", "company_name": "Acme", "status": "Current"},
           {"package_ndc": "0002-0001-01", "company_name": "Borel", "therapeutic_category": ["A", "B"]}]


def _payload(records):
    return json.dumps({"meta": {"results": {"total": len(records)}}, "results": records})


def test_a_corrupt_archive_fails_loudly(spark, tmp_path):
    (tmp_path / "bad.zip").write_bytes(b"not a zip")
    with pytest.raises(Exception, match="corrupt archive"):
        read_zipped_json(spark, str(tmp_path)).collect()


def test_empty_tables_and_appends(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    create_tables(store, STAGED_TABLES, "staged")
    assert all(store.read("staged", t).count() == 0 for t in STAGED_TABLES)
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    assert append_table(df, "scarcity_test_append") == 2
    assert append_table(df.select("v", "k"), "scarcity_test_append") == 2
    assert spark.table("scarcity_test_append").where(F.col("k") == "a").count() == 2
    spark.sql("DROP TABLE scarcity_test_append")


def test_objects_present_lists_only_existing_objects(spark):
    spark.createDataFrame([(1,)], "x int").createOrReplaceTempView("scarcity_present_view")
    got = objects_present(spark, ["no_such_table"], ["scarcity_present_view"]).collect()
    assert [tuple(r) for r in got] == [("scarcity_present_view", "view", "available", 1)]


def test_accent_folding_is_opt_in(spark):
    df = spark.createDataFrame([("Acme",), ("ACMÉ",), ("acme",)], "c string")
    assert df.select(fold_case("c")).distinct().count() == 2
    assert df.groupBy(fold_case("c", accents=True)).count().count() == 1

"""Streaming jobs resume after a stop and end with the batch results."""

import collections

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from scarcity.plans import enrich as enrich_plan
from scarcity.plans import reports, staging
from scarcity.schemas import SHORTAGE_NOTICES
from scarcity.sources.raw import RawTables
from scarcity.sources.store import SnapshotStore
from scarcity.streaming import start_company_counts, start_enrichment
from scarcity.streaming.notices import COUNTS_KIND

PARTS = 4


@pytest.fixture(scope="module")
def arrivals(spark, sample_dir, tmp_path_factory):
    """The odd notices split into arrival files by received_at quartile."""
    raw = RawTables(spark, sample_dir("odd"))
    staged = raw.notices.withColumn("_part", F.ntile(PARTS).over(Window.orderBy("received_at")))
    folder = tmp_path_factory.mktemp("arrivals")
    parts = []
    for i in range(1, PARTS + 1):
        path = folder / f"part{i}"
        staged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(str(path))
        parts.append(path)
    return raw, parts


def _land(parts, landing, upto):
    landing.mkdir(exist_ok=True)
    for i, part in enumerate(parts[:upto]):
        for f in part.glob("*.parquet"):
            target = landing / f"arrival{i}-{f.name}"
            if not target.exists():
                target.write_bytes(f.read_bytes())


def test_enrichment_resumes_without_loss_or_repeats(spark, arrivals, tmp_path):
    raw, parts = arrivals
    cat = enrich_plan.catalogue(staging.flatten_products(raw.products), staging.explode_packaging(raw.products))
    landing, sink, ck = tmp_path / "landing", str(tmp_path / "sink"), str(tmp_path / "ck")
    _land(parts, landing, 2)
    start_enrichment(spark.readStream.schema(SHORTAGE_NOTICES).parquet(str(landing)), cat, sink, ck).awaitTermination()
    _land(parts, landing, PARTS)
    start_enrichment(spark.readStream.schema(SHORTAGE_NOTICES).parquet(str(landing)), cat, sink, ck).awaitTermination()
    got = collections.Counter(map(tuple, spark.read.parquet(sink).collect()))
    want_rows = enrich_plan.enrich(staging.flatten_notices(raw.notices, keep=("received_at",)), cat).collect()
    want = collections.Counter(map(tuple, want_rows))
    assert sum(got.values()) == raw.notices.count()
    assert got == want


def test_company_counts_resume_and_equal_the_batch_view(spark, arrivals, tmp_path):
    raw, parts = arrivals
    cat = enrich_plan.catalogue(
        staging.flatten_products(raw.products), staging.explode_packaging(raw.products), with_products=False
    )
    landing, ck = tmp_path / "landing", str(tmp_path / "ck")
    store = SnapshotStore(spark, str(tmp_path / "store"))
    _land(parts, landing, 1)
    start_company_counts(spark.readStream.schema(SHORTAGE_NOTICES).parquet(str(landing)), cat, store, ck).awaitTermination()
    _land(parts, landing, PARTS)
    start_company_counts(spark.readStream.schema(SHORTAGE_NOTICES).parquet(str(landing)), cat, store, ck).awaitTermination()
    got = collections.Counter(map(tuple, store.read(COUNTS_KIND, "counts").collect()))
    E = enrich_plan.enriched_from_raw(raw.notices, raw.products, with_products=False)
    want = collections.Counter(map(tuple, reports.current_manufacturer_risk(E).collect()))
    assert got == want

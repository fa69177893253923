"""Streaming enrichment and per-company counts of shortage notices.

Notices arrive as a stream (any streaming source with the raw notice schema);
the catalogue is a static snapshot. No watermark is set: every notice counts,
however late it arrives, so both jobs keep exact results.

* :func:`start_enrichment` appends each enriched notice to a Parquet sink. The
  file sink's log and the checkpoint make the output exactly-once across
  restarts: a restarted query resumes after the last committed batch.
* :func:`start_company_counts` maintains, per company, the distinct packages
  and products that are currently short. Distinct counts are kept by
  deduplicating (company, kind, value) triples in streaming state and
  counting them per company; each batch's complete result is published as a
  store snapshot, and the checkpointed state makes a restart count nothing
  twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scarcity.functions import fold_case, is_current
from scarcity.plans import enrich as enrich_plan
from scarcity.plans.staging import flatten_notices
from scarcity.sources.store import SnapshotStore

COUNTS_KIND = "current_company_counts"


def enrich_notice_stream(notices: DataFrame, catalogue_df: DataFrame) -> DataFrame:
    """E without ``shortage_id`` plus ``received_at``, for a stream or a
    batch of raw notices: a stream-static left join to the catalogue."""
    staged = flatten_notices(notices, keep=("received_at",))
    enriched = enrich_plan.enrich(staged, catalogue_df)
    present = [c for c in enrich_plan.ENRICHED_COLUMNS if c in enriched.columns]
    return enriched.select(*present, "received_at")


def start_enrichment(
    notices: DataFrame,
    catalogue_df: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending enriched notices to ``sink_path`` (Parquet)."""
    writer = (
        enrich_notice_stream(notices, catalogue_df)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink_path)


def current_company_counts(enriched: DataFrame) -> DataFrame:
    """Per company key: smallest spelling, distinct current packages and
    distinct current products, for a stream of enriched notices."""
    cur = enriched.where(is_current("status") & F.col("company_name").isNotNull()).withColumn(
        "_key", fold_case("company_name")
    )

    def tagged(kind: str, value: str) -> DataFrame:
        return cur.select("_key", F.lit(kind).alias("_kind"), F.col(value).alias("_value"))

    triples = (
        tagged("name", "company_name")
        .unionByName(tagged("package", "package_ndc").where(F.col("_value").isNotNull()))
        .unionByName(tagged("product", "product_ndc").where(F.col("_value").isNotNull()))
        .dropDuplicates(["_key", "_kind", "_value"])
    )
    return triples.groupBy("_key").agg(
        F.min(F.when(F.col("_kind") == "name", F.col("_value"))).alias("company_name"),
        F.count_if(F.col("_kind") == "package").alias("current_affected_packages"),
        F.count_if(F.col("_kind") == "product").alias("current_affected_products"),
    ).drop("_key")


def start_company_counts(
    notices: DataFrame,
    catalogue_df: DataFrame,
    store: SnapshotStore,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the per-company current counts up to date in ``store``."""
    counts = current_company_counts(enrich_notice_stream(notices, catalogue_df))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Snapshot ids sort by batch id, so the newest committed snapshot is
        # the latest batch; a replayed batch commits the same rows again.
        store.publish(COUNTS_KIND, {"counts": batch}, snapshot_id=f"{batch_id:015d}-{uuid.uuid4().hex[:8]}")

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(publish)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

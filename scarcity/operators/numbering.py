"""Gap-free row numbers along a global order, without a single-partition window.

``row_number()`` over an un-partitioned window moves every row into one task.
Instead the rows are range-partitioned on the order (plus a tie-breaker that
spreads identical copies, so even a hot group of copies is split) and sorted
inside each partition, and each row records its position (partition and place
in it). They are then written once as Parquet to a fresh folder under the
session's checkpoint directory and read back. The per-partition row counts
(one row per partition, a bounded table) give each partition its offset, which
is broadcast back. Ids depend only on the stored positions, so they are the
same under task retries and executor loss, and the write cuts the lineage.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder. ``spark.checkpoint.dir`` names the
    shared folder on a cluster; only a local-mode session without that setting
    gets a fresh folder of its own. A remote (Spark Connect) session has no
    local context: its server's own setting applies."""
    try:
        sc = spark.sparkContext
    except Exception:  # remote sessions expose no SparkContext
        return spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="scarcity-checkpoint-"))
    else:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; numbering "
            "rows writes the ordered table there"
        )
    return sc.getCheckpointDir()


def _materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new folder under the checkpoint directory and
    return it read back (the folder is never reused)."""
    spark = df.sparkSession
    base = ensure_checkpoint_dir(spark)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = f"{base.rstrip('/')}/numbered-rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(T.StructType(df.schema.fields)).parquet(path)


def _order_columns(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    id_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """``df`` plus ``id_col`` = 1..N along ``order_by`` (strings sort ascending,
    nulls first). Rows that tie on every order column get consecutive ids in
    no particular order, so order on all columns that distinguish rows."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = _order_columns(order_by)
    columns = df.columns
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    # Without an explicit count the range shuffle starts from
    # spark.sql.shuffle.partitions and adaptive execution may coalesce it to
    # the data's size; positions are read only after the write fixes the
    # layout, so any partitioning gives the same ids.
    ranged = (
        tied.repartitionByRange(partitions, *keys, F.col("_tie"))
        if partitions
        else tied.repartitionByRange(*keys, F.col("_tie"))
    )
    sorted_rows = (
        ranged.sortWithinPartitions(*keys, F.col("_tie"))
        .drop("_tie")
        .withColumn("_row_pos", F.monotonically_increasing_id())
    )
    ordered = _materialize(sorted_rows)
    part = F.shiftright(F.col("_row_pos"), _POSITION_BITS)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    local = F.col("_row_pos") - F.shiftleft(F.col("_part"), _POSITION_BITS)
    return (
        ordered.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .select((F.col("_offset") + local + 1).cast("long").alias(id_col), *columns)
    )

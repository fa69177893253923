"""Mixing sources to target weights by systematic sampling.

Every source gets a target size from its weight. A document's expected copies
are its source's target over its source's size. Within a source the documents
are put in order of size, their expected copies are summed up one after the
other, one random offset is added, and a document is emitted once for each whole
number that its step crosses. As neighbours in that order are of like size, the
size taken differs from the target by about one document.

The running sums need no single task: documents are numbered inside small cells
(source, size, hash bucket), and the cells' counts give each cell its start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .texts import word_count

#: Documents of one source and size are numbered in this many separate groups.
BUCKETS = 1024
_SOURCE, _SIZE, _BUCKET = "_source_key", "_doc_size", "_bucket"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table with one row per source and its ``source_size``.

    Sources in order of their name (by code point, null last) take the weights in
    turn and divide ``share`` times the total size by weight. No target exceeds
    ``most`` times its source's size; what is cut off goes to the others, by weight.
    The table holds a row per source, so ordering it in one task is fine.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(in_order) - 1) % len(weights) + 1)
    capped_first = Window.orderBy("fills_at", "source")
    everything = Window.partitionBy()
    return (
        sizes.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * float(most))
        .withColumn("fills_at", F.col("most") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything) * float(share))
        # If all sources before this one were full, the rest would get this much per weight.
        .withColumn(
            "level",
            (F.col("total") - F.sum("most").over(capped_first) + F.col("most"))
            / F.sum("weight").over(capped_first.rowsBetween(0, Window.unboundedFollowing)),
        )
        .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
        .drop("weight", "most", "fills_at", "total", "level")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    key: str = "doc_id",
    source: str = "source",
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` (both of the row's source) and
    ``copies``, the number of times the mix takes the row.

    ``size`` defaults to the words of ``text`` (null: 0). A row without a source
    belongs to the null source. Repeated rows count as rows of their own. Nothing
    depends on chance but ``seed``: the same rows give the same mix. Columns of
    ``docs`` with one of the added names are replaced. To write out the mix, see
    ``emit``.
    """
    size = word_count(F.col("text")) if size is None else size
    added = ["size", "source_size", "target", "copies"]
    rows = (
        docs.withColumns(
            {
                _SIZE: size.cast("long"),
                _SOURCE: F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")),
                _BUCKET: F.pmod(F.xxhash64(key), F.lit(BUCKETS)),
            }
        )
    ).drop(*[c for c in added if c != source])
    cells = rows.groupBy(_SOURCE, _SIZE, _BUCKET).agg(F.count("*").alias("n"))
    sizes = cells.groupBy(_SOURCE, _SIZE).agg(F.sum("n").alias("n"))
    before = (Window.unboundedPreceding, -1)
    sources = (
        sizes.groupBy(_SOURCE)
        .agg(F.sum(F.col(_SIZE) * F.col("n")).alias("source_size"))
        .withColumn("source", F.when(F.col(_SOURCE) != "", F.substring(_SOURCE, 2, 1 << 30)))
    )
    targets = source_targets(sources, weights, share, most).drop("source")
    by_size = Window.partitionBy(_SOURCE).orderBy(_SIZE).rowsBetween(*before)
    by_bucket = Window.partitionBy(_SOURCE, _SIZE).orderBy(_BUCKET).rowsBetween(*before)
    starts = (
        cells.withColumn("in_size", F.coalesce(F.sum("n").over(by_bucket), F.lit(0)))
        .drop("n")
        .join(
            sizes.select(_SOURCE, _SIZE, F.coalesce(F.sum("n").over(by_size), F.lit(0)).alias("in_source")),
            [_SOURCE, _SIZE],
        )
        .join(targets, _SOURCE)
        .select(
            _SOURCE, _SIZE, _BUCKET, "source_size", "target", (F.col("in_size") + F.col("in_source")).alias("_start")
        )
    )
    # Rows that share their key are told apart by their content; equal rows are alike.
    content = F.xxhash64(*[F.col(c) for c in docs.columns if c not in added])
    place = F.row_number().over(Window.partitionBy(_SOURCE, _SIZE, _BUCKET).orderBy(key, content))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(_SOURCE, F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    reached = F.col("_start") + F.col("_place")
    return (
        rows.withColumn("_place", place)
        .join(starts, [_SOURCE, _SIZE, _BUCKET])
        .withColumn("copies", F.floor(reached * rate + offset) - F.floor((reached - 1) * rate + offset))
        .withColumnRenamed(_SIZE, "size")
        .drop(_SOURCE, _BUCKET, "_place", "_start")
    )


def emit(mixed: DataFrame) -> DataFrame:
    """Each row as often as the mix takes it, without the columns of the mix."""
    times = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("_copy")
    return mixed.select("*", times).drop("_copy", "size", "source_size", "target", "copies")

"""Landed feed files to delivery rows ``(file_name, payload)``.

Feeds arrive as JSON files, or as zip archives of JSON files. Each file is one
delivery whose text is parsed by :mod:`scarcity.sources.envelopes`. A JSON
envelope cannot be split, so Spark parallelises across files: one file is one
row, and archives are unpacked on the executors, one archive per row.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DELIVERY_SCHEMA = "file_name string, payload string"


def read_json_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per landed JSON file with its whole text."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths, wholetext=True).select(
        F.input_file_name().alias("file_name"), F.col("value").alias("payload")
    )


def _unzip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Members of each archive in a batch; a corrupt archive raises, naming it."""
    for batch in batches:
        names, payloads = [], []
        for path, content in zip(batch["path"], batch["content"]):
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for member in archive.namelist():
                        if member.endswith("/"):
                            continue
                        names.append(f"{path}!{member}")
                        payloads.append(archive.read(member).decode("utf-8"))
            except zipfile.BadZipFile as exc:
                raise ValueError(f"corrupt archive {path}: {exc}") from exc
        yield pd.DataFrame({"file_name": names, "payload": payloads})


def read_zipped_json(spark: SparkSession, paths: str | Sequence[str], pattern: str = "*.zip") -> DataFrame:
    """One row per JSON member of the zip archives under ``paths``
    (``file_name`` is ``<archive>!<member>``). Archives are read as binary
    files and unpacked on the executors in Arrow batches."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    archives = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(paths)
    return archives.select("path", "content").mapInPandas(_unzip, DELIVERY_SCHEMA)


def as_envelopes(deliveries: DataFrame, feed: str) -> DataFrame:
    """Delivery rows as feed envelopes: ids are stable hashes of the file name
    and payload, and the landing time is when they were read."""
    return deliveries.select(
        F.xxhash64("file_name", "payload").alias("envelope_id"),
        F.lit(feed).alias("feed"),
        "file_name",
        F.current_timestamp().alias("landed_at"),
        "payload",
    )

"""The raw tables, read with their declared schemas (no inference, so a
scan reads only the columns a plan uses)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scarcity.schemas import RAW_TABLES


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Raw table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(RAW_TABLES[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Raw table ``name`` with the columns that its files have, to profile it."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RawTables:
    """Lazily read raw tables of one data folder."""

    spark: SparkSession
    data_dir: str

    @property
    def products(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, "ndc_products")

    @property
    def notices(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, "shortage_notices")

    @property
    def envelopes(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, "feed_envelopes")

    @property
    def archives(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, "feed_archives")

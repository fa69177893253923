"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``. Only a local-mode session, whose
    tasks all run on this machine, may leave it unset."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    try:
        local = spark.sparkContext.master.startswith("local[") or spark.sparkContext.master == "local"
    except PySparkException:
        local = False
    if not local:
        raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    folder = tempfile.mkdtemp(prefix="scarcity-llm-")
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    Later steps then start from files that survive a lost executor, and a row
    keeps the values it was written with. The folder's owner expires old files.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/llm-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

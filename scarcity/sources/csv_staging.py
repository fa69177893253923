"""CSV staging files: a header row, no index column, read back under the
declared schema.

Quotes are escaped by doubling them and every non-empty value is quoted, so
commas, quotes, newlines and leading or trailing spaces survive the round trip;
leading zeros survive because the schema keeps codes as text. Null and the
empty string are both written as an empty field and read back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV part files with a header; an empty table still
    gets a file holding the header."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read staged CSV files under ``schema``; empty fields are null."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)

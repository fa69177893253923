"""Exposure of companies over any period, from one mergeable summary per company and month.

A summary holds sketches of the distinct packages and products. Sketches of several months
merge into that of the whole period, in which a package posted in many months counts
once. So no question about a period reads the notices again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scarcity.functions import DURATION_FORMATS, fold_case, parse_date
from scarcity.operators import smallest_spelling
from scarcity.sources.store import SnapshotStore

KIND = "exposure_summaries"
#: Sketches have 2 ** 12 registers: a standard error of 1.6%, and less for small counts.
PRECISION = 12


def monthly_summaries(E: DataFrame) -> DataFrame:
    """A summary for each company and posting month; rows without one of the two are left out."""
    posted = F.trunc(parse_date("initial_posting_date", DURATION_FORMATS), "month")
    rows = E.select(fold_case("company_name").alias("company_key"), posted.alias("month"), "company_name", "package_ndc", "product_ndc")
    return (
        rows.where("company_key IS NOT NULL AND month IS NOT NULL")
        .groupBy("company_key", "month")
        .agg(
            smallest_spelling("company_name").alias("company_name"),
            F.hll_sketch_agg("package_ndc", PRECISION).alias("packages"),
            F.hll_sketch_agg("product_ndc", PRECISION).alias("products"),
        )
    )


def store_summaries(store: SnapshotStore, E: DataFrame) -> DataFrame:
    """Publish the summaries of E and return them read back."""
    store.publish(KIND, {"months": monthly_summaries(E)})
    return store.read(KIND, "months")


def _merged(groups: DataFrame, *keys: str) -> DataFrame:
    counts = {"affected_packages": "packages", "affected_products": "products"}
    return groups.groupBy("company_key", *keys).agg(
        F.min("company_name").alias("company_name"),
        *[F.hll_sketch_estimate(F.hll_union_agg(sketch)).alias(name) for name, sketch in counts.items()],
    )


def exposure_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Packages and products of each company with notices posted from the month of ``first`` to that of ``last``."""
    period = F.col("month").between(F.trunc(F.lit(first), "month"), F.lit(last))
    return _merged(summaries.where(period)).drop("company_key")


def rolling_exposure(summaries: DataFrame, months: int = 12) -> DataFrame:
    """For each company and month, its exposure in the ``months`` months that end with it, up to the latest
    month of any company. Each company shows one spelling, the smallest of all its months."""
    latest = summaries.agg(F.max("month")).scalar()
    ends = F.sequence("month", F.least(F.add_months("month", months - 1), latest), F.expr("interval 1 month"))
    reached = summaries.withColumn("month", F.explode(ends))
    names = summaries.groupBy("company_key").agg(F.min("company_name").alias("company_name"))
    return _merged(reached, "month").drop("company_name").join(names, "company_key").select(
        "company_name", "month", "affected_packages", "affected_products"
    )

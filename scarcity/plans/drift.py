"""Monthly shares of faulty notices, stored as a history, and sudden jumps in them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scarcity.functions import is_blank, is_malformed_date, percent, utc_month
from scarcity.sources.store import SnapshotStore, new_snapshot_id

KIND = "feed_drift"
FAULTS = {
    "missing_package_ndc": is_blank,
    "missing_company_name": is_blank,
    "missing_status": is_blank,
    "invalid_initial_posting_date": is_malformed_date,
    "invalid_update_date": is_malformed_date,
}
HISTORY = "month date, metric string, value double"


@dataclass(frozen=True)
class Limits:
    #: Months before the one judged that form its history, and how many it needs.
    months: int = 12
    least_months: int = 6
    #: An alert exceeds the median by this many median deviations, and by more than these percentage points.
    deviations: int = 5
    points: int = 1


def monthly_shares(E: DataFrame) -> DataFrame:
    """Percentage of each month's notices with each fault, by the month in which they were received."""
    faults = {name: faulty(name.split("_", 1)[1]) for name, faulty in FAULTS.items()}
    faults["unmatched"] = F.col("product_ndc").isNull()
    counts = E.groupBy(utc_month("received_at").alias("month")).agg(
        F.count("*").alias("n"), *[F.count_if(fault).alias(name) for name, fault in faults.items()]
    )
    shares = [F.struct(F.lit(name).alias("metric"), percent(F.col(name), F.col("n")).alias("value")) for name in faults]
    return counts.select("month", F.inline(F.array(*shares)))


def _median(values: Column) -> Column:
    """Exact median of an array of decimals; of an even number, the mean of the middle two."""
    ordered, n = F.array_sort(values), F.size(values)
    middle = [F.get(ordered, F.floor((n - 1 + up) / 2).cast("int")) for up in (0, 1)]
    return ((middle[0] + middle[1]) * F.lit("0.5").cast("decimal(2, 1)")).cast("decimal(12, 4)")


def judge(history: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Each month's value against the median of the months before it: ``OK``, ``ALERT``, or ``NO HISTORY``
    where there are too few. One row for each month and metric is compared with few others."""
    before = Window.partitionBy("metric").orderBy("month").rowsBetween(-limits.months, -1)
    exact = F.col("value").cast("decimal(10, 4)")
    past = history.withColumn("exact", exact).withColumn("past", F.collect_list("exact").over(before))
    enough = F.size("past") >= limits.least_months
    based = past.withColumn("baseline", F.when(enough, _median(F.col("past"))))
    distances = F.transform("past", lambda x: F.abs(x - F.col("baseline")))
    spread = based.withColumn("deviation", F.when(enough, _median(distances)))
    above = F.col("exact") - F.col("baseline")
    jump = (above > F.col("deviation") * limits.deviations) & (above > limits.points)
    result = F.when(~enough, "NO HISTORY").when(jump, "ALERT").otherwise("OK")
    return spread.select(
        "month", "metric", "value", F.col("baseline").cast("double"), F.col("deviation").cast("double"), result.alias("result")
    )


def monitor(store: SnapshotStore, E: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Store the shares of months that the history lacks, and judge every month from the
    history. A month's shares are stored once, so run this when the month is over."""
    known = store.read_all(KIND, "history", HISTORY)
    months = [] if known is None else [r["month"] for r in known.select("month").distinct().collect()]
    fresh = monthly_shares(E.where(~utc_month("received_at").isin(months)) if months else E)
    path = store.write(sid := new_snapshot_id(), "history", fresh)
    if known is None or not store.spark.read.schema(HISTORY).parquet(path).isEmpty():
        store.commit(sid, KIND, ["history"])
    return judge(store.read_all(KIND, "history", HISTORY), limits)

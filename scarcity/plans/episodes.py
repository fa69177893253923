"""Shortage episodes: the spans during which a package was continuously reported short."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scarcity.functions import DEFAULT_AS_OF, DURATION_FORMATS, classify_brand, fold_case, parse_date


def episodes(notices: DataFrame) -> DataFrame:
    """``package_ndc``, ``started_on`` and ``ended_on`` of each episode, from staged notices.

    A current notice starts an episode when none is open and the next resolved one ends it;
    on one date, current comes first. An open episode has a null end. Notices without a
    package code, a readable update date or one of the two statuses play no part.

    Notices are first reduced to distinct (package, date, status) rows, so even a package
    with a third of all notices has at most two rows a day when it is ordered."""
    status = fold_case("status")
    days = (
        notices.where(F.col("package_ndc").isNotNull() & status.isin("current", "resolved"))
        .select("package_ndc", parse_date("update_date", DURATION_FORMATS).alias("on"), (status == "resolved").alias("resolved"))
        .where(F.col("on").isNotNull())
        .distinct()
    )
    in_order = Window.partitionBy("package_ndc").orderBy("on", "resolved")
    before = F.lag("resolved", 1, True).over(in_order)
    turns = days.withColumn("before", before).where(F.col("resolved") != F.col("before"))
    return (
        turns.withColumn("ended_on", F.lead("on").over(in_order))
        .where(~F.col("resolved"))
        .select("package_ndc", F.col("on").alias("started_on"), "ended_on")
    )


def shortage_episodes(notices: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Episodes with their length and whether the package's drug is branded."""
    brands = catalogue.select("package_ndc", "brand_name")
    return episodes(notices).join(brands, "package_ndc", "left").select(
        "package_ndc",
        classify_brand("brand_name").alias("drug_type"),
        "started_on",
        "ended_on",
        F.datediff("ended_on", "started_on").alias("length_days"),
    )


def active_shortages_by_month(found: DataFrame) -> DataFrame:
    """Per calendar month without gaps: episodes begun, ended, and still open at its end.

    The running total goes over one row per month, whatever the number of notices."""
    changes = (
        found.select(
            F.inline(
                F.array(
                    F.struct(F.col("started_on").alias("on"), F.lit(1).alias("began"), F.lit(0).alias("ended")),
                    F.struct(F.col("ended_on").alias("on"), F.lit(0).alias("began"), F.lit(1).alias("ended")),
                )
            )
        )
        .where(F.col("on").isNotNull())
        .groupBy(F.trunc("on", "month").alias("month"))
        .agg(F.sum("began").alias("began"), F.sum("ended").alias("ended"))
    )
    span = changes.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    none = F.lit(0).cast("long")
    return (
        months.join(changes, "month", "left")
        .select("month", F.coalesce("began", none).alias("began"), F.coalesce("ended", none).alias("ended"))
        .withColumn("active_at_end", F.sum(F.col("began") - F.col("ended")).over(Window.orderBy("month")))
    )


def shortage_survival(found: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Product-limit estimate of the share of shortages that last longer than each number of
    days, per drug type, from episodes that began by ``as_of``.

    An episode that is still open then counts as at risk for the days it has lasted so far. The
    episodes are first counted per type and length, so the running figures go over one
    row for each length, whatever the number of episodes."""
    today = F.lit(str(as_of or DEFAULT_AS_OF)).cast("date")
    over = F.coalesce(F.col("ended_on") <= today, F.lit(False))
    lasted = F.when(over, F.col("length_days")).otherwise(F.datediff(today, "started_on"))
    counts = (
        found.where(F.col("started_on") <= today)
        .groupBy("drug_type", lasted.alias("day"))
        .agg(F.count("*").alias("episodes"), F.count_if(over).alias("ended"))
    )
    by_length = Window.partitionBy("drug_type").orderBy("day")
    at_risk = F.sum("episodes").over(by_length.rowsBetween(0, Window.unboundedFollowing))
    days = counts.withColumn("at_risk", at_risk).where("ended > 0")
    left = F.product(1 - F.col("ended") / F.col("at_risk")).over(by_length)
    return days.select("drug_type", "day", "at_risk", "ended", left.alias("share_unresolved"))

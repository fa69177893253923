"""Data-quality and health checks on the staged and enriched tables. Scalar
metrics of one table are fused into a single aggregation pass."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scarcity.functions import COMPACT, fold_case, is_blank, is_malformed_date, parse_date, percent
from scarcity.operators import smallest_spelling, metrics_long, top_k
from scarcity.plans.reports import E_ORDER
from scarcity.schemas import NOTICE_ORDER, WIDTHS

LOG = logging.getLogger(__name__)


def join_coverage(E: DataFrame) -> DataFrame:
    """Share of notices that joined to a catalogue product."""
    t = E.agg(F.count(F.lit(1)).alias("total_rows"), F.count("product_ndc").alias("joined_rows"))
    return t.select(
        F.lit("ndc_join_coverage").alias("metric"),
        "total_rows",
        "joined_rows",
        (F.col("total_rows") - F.col("joined_rows")).alias("unjoined_rows"),
        percent(F.col("joined_rows"), F.col("total_rows"), 2).alias("join_success_pct"),
    )


def missing_keys(E: DataFrame) -> DataFrame:
    """Notices with a blank package code, company or status."""
    return metrics_long(
        E,
        {
            "missing_package_ndc": F.count_if(is_blank("package_ndc")),
            "missing_company_name": F.count_if(is_blank("company_name")),
            "missing_status": F.count_if(is_blank("status")),
        },
        value_col="issue_count",
    )


def duplicate_ids(E: DataFrame, id_col: str = "shortage_id") -> DataFrame:
    """Number of ids that occur in more than one row."""
    repeated = E.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return repeated.agg(F.count(F.lit(1)).alias("duplicate_count")).select(
        F.lit("duplicate_shortage_ids").alias("metric"), "duplicate_count"
    )


def invalid_dates(E: DataFrame) -> DataFrame:
    """Notices whose posting or update date text is not eight digits."""
    return metrics_long(
        E,
        {
            "invalid_initial_posting_date": F.count_if(is_malformed_date("initial_posting_date")),
            "invalid_update_date": F.count_if(is_malformed_date("update_date")),
        },
        value_col="invalid_count",
    )


def status_summary(E: DataFrame) -> DataFrame:
    """Rows per case-insensitive status, the missing status included."""
    return (
        E.groupBy(fold_case("status").alias("_s"))
        .agg(smallest_spelling("status").alias("status"), F.count(F.lit(1)).alias("row_count"))
        .select(F.lit("status_distribution").alias("metric"), "status", "row_count")
    )


def unmatched_sample(E: DataFrame, notices: DataFrame, n: int = 15) -> DataFrame:
    """The most recently numbered notices that matched no product.

    ``notices`` are the staged notices of ``E``; neither needs ids. Ids run along the notice
    columns, so the last ``n`` rows in that order are taken first, and the id of each is the number of
    notices up to it. No notice is sorted or stored for that."""

    def position(columns: Sequence[str]) -> Column:
        return F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(columns)])

    unmatched = E.where(F.col("product_ndc").isNull())
    found = top_k(unmatched.select(position(E_ORDER).alias("at")), n, [F.col("at").desc()])
    last = found.agg(F.sort_array(F.collect_list("at"), asc=False).alias("last"))
    # A notice comes after the smallest of the n rows, after the two smallest, and so on.
    passed = F.size(F.filter("last", lambda row: row < F.col("at")))
    counts = (
        notices.select(position(NOTICE_ORDER).alias("at"))
        .withColumn("last", last.scalar())
        .groupBy(passed.alias("passed"))
        .agg(F.count(F.lit(1)).alias("notices"))
        .agg(F.collect_list(F.struct("passed", "notices")))
    )
    listed = last.withColumn("counts", counts.scalar()).select("*", F.posexplode("last").alias("i", "row"))
    up_to = F.aggregate(
        F.filter("counts", lambda c: c["passed"] < F.size("last") - F.col("i")),
        F.lit(0).cast("long"),
        lambda total, c: total + c["notices"],
    )
    # Identical notices have ids in a row.
    copies_after = F.col("i") - F.array_position("last", F.col("row")) + 1
    names = ["package_ndc", "shortage_generic_name", "company_name", "status"]
    return listed.select(
        (up_to - copies_after).alias("shortage_id"), *[F.col(f"row.c{E_ORDER.index(c)}").alias(c) for c in names]
    )


def enriched_non_empty(E: DataFrame) -> DataFrame:
    """PASS when the enriched table holds rows."""
    return E.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("shortages_with_ndc_status").alias("check_name"),
        F.when(F.col("row_count") > 0, "PASS").otherwise("FAIL").alias("result"),
        "row_count",
    )


def latest_update(E: DataFrame, parsed: bool = False) -> DataFrame:
    """Freshness: the greatest update date text (binary order), or with
    ``parsed`` the text of the latest real compact date."""
    if parsed:
        value = F.max_by("update_date", parse_date("update_date", COMPACT))
    else:
        value = F.max("update_date")
    return E.agg(value.alias("most_recent_update")).select(
        F.lit("latest_update_date").alias("metric"), "most_recent_update"
    )


def key_violations(keyed_tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values that are null or repeated, per table."""
    parts = []
    for name, (df, key) in keyed_tables.items():
        counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(
            counts.where(F.col("key_value").isNull() | (F.col("row_count") > 1)).select(
                F.lit(name).alias("table_name"), "key_value", "row_count"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-null foreign key has no parent row."""
    return child.where(F.col(key).isNotNull()).join(
        parent.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti"
    ).select(*child.columns)


def width_violations(tables: Mapping[str, DataFrame], widths: Mapping[str, Mapping[str, int]] = WIDTHS) -> DataFrame:
    """Values longer than their declared width, per table and column."""
    parts = []
    for name, df in tables.items():
        cols = widths[name]
        counted = metrics_long(
            df,
            {c: F.count_if(F.length(c) > w) for c, w in cols.items()},
            name_col="column_name",
            value_col="issue_count",
        )
        parts.append(counted.select(F.lit(name).alias("table_name"), "column_name", "issue_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- the check suite

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("result", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def _as_text(c) -> F.Column:
    return F.col(c).cast("string")


def _coverage_rows(E: DataFrame) -> DataFrame:
    cov = join_coverage(E)
    pairs = F.array(
        F.struct(F.lit("total_rows").alias("metric"), _as_text("total_rows").alias("value")),
        F.struct(F.lit("joined_rows").alias("metric"), _as_text("joined_rows").alias("value")),
        F.struct(F.lit("unjoined_rows").alias("metric"), _as_text("unjoined_rows").alias("value")),
        F.struct(
            F.lit("join_success_pct").alias("metric"),
            F.when(
                F.col("join_success_pct").isNotNull(), F.format_string("%.2f", "join_success_pct")
            ).alias("value"),
        ),
    )
    return cov.select(F.inline(pairs)).select(
        F.lit("ndc_join_coverage").alias("check_name"), "metric", "value", F.lit(None).cast("string").alias("result")
    )


def _missing_rows(E: DataFrame) -> DataFrame:
    return missing_keys(E).select(
        F.lit("missing_keys").alias("check_name"), "metric", _as_text("issue_count").alias("value"),
        F.lit(None).cast("string").alias("result"),
    )


def _duplicate_rows(E: DataFrame) -> DataFrame:
    return duplicate_ids(E).select(
        F.lit("duplicate_ids").alias("check_name"), "metric", _as_text("duplicate_count").alias("value"),
        F.lit(None).cast("string").alias("result"),
    )


def _invalid_rows(E: DataFrame) -> DataFrame:
    return invalid_dates(E).select(
        F.lit("invalid_dates").alias("check_name"), "metric", _as_text("invalid_count").alias("value"),
        F.lit(None).cast("string").alias("result"),
    )


def _non_empty_rows(E: DataFrame) -> DataFrame:
    return enriched_non_empty(E).select(
        F.lit("enriched_non_empty").alias("check_name"),
        F.col("check_name").alias("metric"),
        F.col("result").alias("value"),
        "result",
    )


def _latest_rows(E: DataFrame) -> DataFrame:
    return latest_update(E).select(
        F.lit("latest_update").alias("check_name"), "metric", F.col("most_recent_update").alias("value"),
        F.lit(None).cast("string").alias("result"),
    )


DEFAULT_CHECKS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "ndc_join_coverage": _coverage_rows,
    "missing_keys": _missing_rows,
    "duplicate_ids": _duplicate_rows,
    "invalid_dates": _invalid_rows,
    "enriched_non_empty": _non_empty_rows,
    "latest_update": _latest_rows,
}

# Metric names each check reports, used to label its rows when it raises.
CHECK_METRICS = {
    "ndc_join_coverage": ["total_rows", "joined_rows", "unjoined_rows", "join_success_pct"],
    "missing_keys": ["missing_package_ndc", "missing_company_name", "missing_status"],
    "duplicate_ids": ["duplicate_shortage_ids"],
    "invalid_dates": ["invalid_initial_posting_date", "invalid_update_date"],
    "enriched_non_empty": ["shortages_with_ndc_status"],
    "latest_update": ["latest_update_date"],
}


def _default_suite_rows(E: DataFrame) -> DataFrame:
    """The default suite in one pass: every scalar metric in a single
    aggregation of E, and repeated ids in a second, joined as one-row tables."""
    total = F.count(F.lit(1))
    joined = F.count("product_ndc")
    scalars = E.agg(
        total.alias("total_rows"),
        joined.alias("joined_rows"),
        percent(joined, total, 2).alias("join_success_pct"),
        F.count_if(is_blank("package_ndc")).alias("missing_package_ndc"),
        F.count_if(is_blank("company_name")).alias("missing_company_name"),
        F.count_if(is_blank("status")).alias("missing_status"),
        F.count_if(is_malformed_date("initial_posting_date")).alias("invalid_initial_posting_date"),
        F.count_if(is_malformed_date("update_date")).alias("invalid_update_date"),
        F.max("update_date").alias("latest_update_date"),
    )
    repeated = (
        E.groupBy("shortage_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        .agg(F.count(F.lit(1)))
    )
    wide = scalars.withColumn("duplicate_shortage_ids", repeated.scalar())
    status = F.when(F.col("total_rows") > 0, "PASS").otherwise("FAIL")
    text = {
        "total_rows": _as_text("total_rows"),
        "joined_rows": _as_text("joined_rows"),
        "unjoined_rows": (F.col("total_rows") - F.col("joined_rows")).cast("string"),
        "join_success_pct": F.when(
            F.col("join_success_pct").isNotNull(), F.format_string("%.2f", "join_success_pct")
        ),
        "missing_package_ndc": _as_text("missing_package_ndc"),
        "missing_company_name": _as_text("missing_company_name"),
        "missing_status": _as_text("missing_status"),
        "duplicate_shortage_ids": _as_text("duplicate_shortage_ids"),
        "invalid_initial_posting_date": _as_text("invalid_initial_posting_date"),
        "invalid_update_date": _as_text("invalid_update_date"),
        "shortages_with_ndc_status": status,
        "latest_update_date": F.col("latest_update_date"),
    }
    owner = {metric: check for check, names in CHECK_METRICS.items() for metric in names}
    entries = [
        F.struct(
            F.lit(owner[m]).alias("check_name"),
            F.lit(m).alias("metric"),
            v.alias("value"),
            (status if m == "shortages_with_ndc_status" else F.lit(None).cast("string")).alias("result"),
        )
        for m, v in text.items()
    ]
    return wide.select(F.inline(F.array(*entries)))


@dataclass
class CheckReport:
    """Results of a check run: one row per metric, and whether any check raised."""

    results: DataFrame
    failed: bool


def run_checks(
    E: DataFrame,
    checks: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
    metrics: Mapping[str, list[str]] | None = None,
) -> CheckReport:
    """Run every check and gather its metric rows; a check that raises gives
    rows with a null value and the error text, and the others still run.

    All checks are first evaluated together as one Spark job. Only if that
    raises is each check run on its own, to find which one fails. Each check
    yields a handful of rows, so results are gathered on the driver and turned
    into one small table.
    """
    default = checks is None
    checks = DEFAULT_CHECKS if checks is None else checks
    metrics = CHECK_METRICS if metrics is None else metrics
    spark = E.sparkSession
    try:
        if default:
            fused = _default_suite_rows(E)
        else:
            parts = [check(E).select(F.lit(name).alias("check_name"), "metric", "value", "result")
                     for name, check in checks.items()]
            fused = parts[0]
            for part in parts[1:]:
                fused = fused.unionByName(part)
        rows = [(r["check_name"], r["metric"], r["value"], r["result"], None) for r in fused.collect()]
        return CheckReport(spark.createDataFrame(rows, RESULT_SCHEMA), False)
    except Exception:  # fall back to one check at a time to isolate the failure
        LOG.warning("the combined check run failed; running the checks one at a time", exc_info=True)
    rows = []
    failed = False
    for name, check in checks.items():
        try:
            got = check(E).collect()
            rows += [(name, r["metric"], r["value"], r["result"], None) for r in got]
        except Exception as exc:  # a failing check is reported, not raised
            failed = True
            message = f"{type(exc).__name__}: {exc}"
            for metric in metrics.get(name, [name]):
                rows.append((name, metric, None, None, message))
    return CheckReport(spark.createDataFrame(rows, RESULT_SCHEMA), failed)


# The lowest and the highest allowed value of a metric, both inclusive; None is no limit.
Limits = tuple[float | None, float | None]

# Counts that the gate takes as percentages of all rows.
SHARES = [*CHECK_METRICS["missing_keys"], *CHECK_METRICS["invalid_dates"]]

DEFAULT_THRESHOLDS: dict[str, Limits] = {
    "total_rows": (1, None),
    "join_success_pct": (80, None),
    "duplicate_shortage_ids": (None, 0),
    **{metric: (None, 5) for metric in SHARES},
}

GATE_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("lowest", T.DoubleType()),
        T.StructField("highest", T.DoubleType()),
        T.StructField("result", T.StringType()),
    ]
)


def gate(
    E: DataFrame,
    thresholds: Mapping[str, Limits] = DEFAULT_THRESHOLDS,
    checks: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> CheckReport:
    """PASS or FAIL for every metric that has a threshold. A metric without a value
    fails: a percentage of an empty table, or a check that raised."""
    measured = {r["metric"]: r["value"] for r in run_checks(E, checks).results.collect()}
    total = int(measured.get("total_rows") or 0)
    rows = []
    for metric, (lowest, highest) in thresholds.items():
        value = measured.get(metric)
        if value is not None and metric in SHARES:
            share = Decimal(100 * int(value)) / total if total else None
            value = share and share.quantize(Decimal("0.01"), ROUND_HALF_UP)
        value = None if value is None else float(value)
        low, high = (None if limit is None else float(limit) for limit in (lowest, highest))
        within = value is not None and (low is None or value >= low) and (high is None or value <= high)
        rows.append((metric, value, low, high, "PASS" if within else "FAIL"))
    results = E.sparkSession.createDataFrame(rows, GATE_SCHEMA)
    return CheckReport(results, any(row[-1] == "FAIL" for row in rows))


def objects_present(spark, tables: list[str], views: list[str]) -> DataFrame:
    """Which of the named tables and views exist in the session catalog, each
    with its row count; absent objects give no row."""
    parts = []
    for kind, names, status in [("table", tables, "exists"), ("view", views, "available")]:
        for name in names:
            if spark.catalog.tableExists(name):
                parts.append(
                    spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
                        F.lit(name).alias("name"), F.lit(kind).alias("kind"), F.lit(status).alias("status"), "row_count"
                    )
                )
    if not parts:
        return spark.createDataFrame([], "name string, kind string, status string, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def notice_arrival_lag(notices_with_arrival: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Feed freshness per update month: notices, those received more than
    ``late_after_days`` after their update date, their share of the notices
    whose lag is known, and the longest lag. Arrival days are UTC calendar
    days, so the result does not depend on the session time zone; an
    unreadable update date is the null month with an unknown lag."""
    from scarcity.functions import DURATION_FORMATS

    updated = parse_date("update_date", DURATION_FORMATS)
    received = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    lag = F.datediff(received, updated)
    rows = notices_with_arrival.select(
        F.date_format(updated, "yyyy-MM").alias("update_month"), lag.alias("_lag")
    )
    late = F.count_if(F.col("_lag") > late_after_days)
    return rows.groupBy("update_month").agg(
        F.count(F.lit(1)).alias("notices"),
        late.alias("late_notices"),
        percent(late, F.count("_lag"), 2).alias("late_share_pct"),
        F.max("_lag").cast("long").alias("max_lag_days"),
    )

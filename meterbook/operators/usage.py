"""Usage reports: typing the CSV rows, per-file summaries and deployment totals.

A usage report lists one customer per row.  Measures arrive as dirty text and
are parsed to decimals (junk counts as 0); deployment and report date come
from the file name.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterbook.config import (
    DEFAULT_PERIOD,
    DEPLOYMENTS,
    GOV_DEPLOYMENTS,
    LIVE_STATES,
    PUBLIC_DEPLOYMENTS,
    REPORT_FILE_MAX_DAYS,
    USAGE_FIRST_PERIOD,
    USAGE_MEASURES,
)
from meterbook.functions.columns import (
    SUM_TYPE,
    file_date,
    is_number_text,
    lit_date,
    number_or_zero,
    report_scope,
    sum_or_zero,
)

SUMMARY_MEASURES = ("eval_count", "paid_count", "licensed_users", "active_users", "storage_used_gb", "s3_usage_gb")


def is_live() -> Column:
    """Customer state exactly 'Expiring soon', 'Active' or 'Created'."""
    return F.coalesce(F.col("customer_state").isin(list(LIVE_STATES)), F.lit(False))


def _is_type(kind: str) -> Column:
    return F.coalesce(F.col("customer_type") == F.lit(kind), F.lit(False))


def ingest(rows: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Typed usage-report rows: scope flags and report date from the file name, decimal measures.

    ``carry`` names further text columns to keep.
    """
    return rows.select(
        "file_name",
        report_scope("file_name", PUBLIC_DEPLOYMENTS).alias("public"),
        report_scope("file_name", GOV_DEPLOYMENTS).alias("gov"),
        file_date("file_name").alias("report_date"),
        "customer_id",
        F.col("customer_state").alias("state"),
        F.col("customer_type").alias("kind"),
        *[number_or_zero(src).alias(name) for name, src in USAGE_MEASURES],
        *carry,
    )


def summary_aggs() -> list[Column]:
    """Live Eval and Paid counts and, over live Paid rows only, the four measure sums."""
    live_paid = is_live() & _is_type("Paid")
    return [
        F.count_if(is_live() & _is_type("Eval")).alias("eval_count"),
        F.count_if(live_paid).alias("paid_count"),
        *[sum_or_zero(F.when(live_paid, number_or_zero(src))).alias(name) for name, src in USAGE_MEASURES],
    ]


def report_summary(rows: DataFrame) -> DataFrame:
    """One row per file: its date, live counts and Paid sums (zeros when nothing is live)."""
    return rows.groupBy("file_name").agg(*summary_aggs()).select(
        "file_name", file_date("file_name").alias("file_date"), *SUMMARY_MEASURES
    )


def usage_totals(summaries: DataFrame, markers: Sequence[str]) -> DataFrame:
    """Report summaries of the files whose name carries a scope marker, added per file date."""
    return (
        summaries.filter(report_scope("file_name", markers))
        .groupBy("file_date")
        .agg(
            F.count(F.lit(1)).alias("files"),
            *[F.sum(m).cast("bigint" if m.endswith("_count") else SUM_TYPE).alias(m) for m in SUMMARY_MEASURES],
        )
    )


def validation(rows: DataFrame) -> DataFrame:
    """Per file and measure: numeric, blank and junk values, and junk on live Paid rows.

    Nothing is dropped: the four classes add up to the file's rows.
    """
    live_paid = is_live() & _is_type("Paid")
    measures = F.array(
        *[F.struct(F.lit(src).alias("measure"), F.col(src).alias("text")) for _, src in USAGE_MEASURES]
    )
    cells = rows.select("file_name", live_paid.alias("live_paid"), F.inline(measures))
    blank = F.col("text").isNull() | ~F.col("text").rlike(r"\S")
    numeric = is_number_text("text")
    junk = ~blank & ~numeric
    return cells.groupBy("file_name", "measure").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(numeric).alias("numeric"),
        F.count_if(blank).alias("blank"),
        F.count_if(junk).alias("junk"),
        F.count_if(junk & F.col("live_paid")).alias("live_paid_junk"),
    )


def nearest_month_start(d: Column) -> Column:
    """The first day of a month nearest to ``d`` (the one of its month or of the next)."""
    this_month = F.trunc(d, "month")
    next_month = F.add_months(this_month, 1)
    return F.when(F.datediff(next_month, d) < F.datediff(d, this_month), next_month).otherwise(this_month)


def period_usage_files(
    rows: DataFrame,
    first_period: dt.date = USAGE_FIRST_PERIOD,
    last_period: dt.date = DEFAULT_PERIOD,
    deployments: Sequence[str] = DEPLOYMENTS,
    max_days: int = REPORT_FILE_MAX_DAYS,
) -> DataFrame:
    """Per deployment and month P, the files dated nearest the first day of P's next month.

    Anchors are a month apart and the window is a week, so a file date can only
    be near the month start closest to it: the anchor is computed from the
    date itself, with no range join.  Ties go to the later date, and every
    file of the chosen date counts.
    """
    files = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
    lowered = F.lower(F.col("file_name"))
    deployment = None
    for d in deployments:
        cond = lowered.startswith(f"{d.lower()}_complete_report_")
        deployment = F.when(cond, F.lit(d)) if deployment is None else deployment.when(cond, F.lit(d))
    dated = (
        files.select("file_name", "rows", deployment.alias("deployment"), file_date("file_name").alias("file_date"))
        .filter(F.col("deployment").isNotNull() & F.col("file_date").isNotNull())
        .withColumn("anchor", nearest_month_start(F.col("file_date")))
        .withColumn("day_distance", F.abs(F.datediff("file_date", "anchor")))
        .filter(F.col("day_distance") <= max_days)
        .withColumn("period", F.add_months("anchor", -1))
        .filter((F.col("period") >= lit_date(first_period)) & (F.col("period") <= lit_date(last_period)))
    )
    nearest = Window.partitionBy("deployment", "period").orderBy(F.col("day_distance").asc(), F.col("file_date").desc())
    return (
        dated.withColumn("_rank", F.dense_rank().over(nearest))
        .filter(F.col("_rank") == 1)
        .select("deployment", "period", "file_name", "file_date", F.col("day_distance").cast("int"), "rows")
    )


def period_usage(rows: DataFrame, deployments: Sequence[str], first_period=USAGE_FIRST_PERIOD, last_period=DEFAULT_PERIOD) -> DataFrame:
    """Per period: live counts and Paid sums over the chosen files of the given deployments.

    Rows are added up per file first; only these summaries meet the chosen files.
    """
    files = period_usage_files(rows, first_period, last_period).filter(F.col("deployment").isin(list(deployments)))
    totals = [F.sum(m).cast("bigint" if m.endswith("_count") else SUM_TYPE).alias(m) for m in SUMMARY_MEASURES]
    return (
        report_summary(rows)
        .join(files.select("period", "file_name"), "file_name")
        .groupBy("period")
        .agg(*totals, F.count(F.lit(1)).alias("files"))
    )


def months(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per first-of-month from ``first`` to ``last``: a calendar, not data."""
    return spark.range(1).select(
        F.explode(F.sequence(lit_date(first), lit_date(last), F.expr("interval 1 month"))).alias("period")
    )

"""The monthly close: land the mailed reports, total usage, cost five billing scopes
and extend the four published report regions by one period.

The billing lines are read and added up once for every scope; the usage
totals come from the reports landed from the mailbox.  The result is the new
period's cells in the long report-history form, written as one partition per
(report, period) so a rerun replaces exactly what it wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.config import DEFAULT_PERIOD, DEFAULT_RUN_DATE, GOV_DEPLOYMENTS, PUBLIC_DEPLOYMENTS
from meterbook.functions.columns import SUM_TYPE, lit_date, number_or_zero, sum_or_zero
from meterbook.operators import billing, mail
from meterbook.operators.usage import is_live
from meterbook.plans import ledgers

USAGE_COLUMNS = (
    ("licensed_users", "licensed_users"),
    ("active_users", "users_with_device"),
    ("storage_used_gb", "storage_used_gb"),
    ("s3_usage_gb", "s3_usage_gb"),
)


def _scope_of(deployment) -> F.Column:
    return (
        F.when(deployment.isin(list(PUBLIC_DEPLOYMENTS)), F.lit("public"))
        .when(deployment.isin(list(GOV_DEPLOYMENTS)), F.lit("gov"))
    )


def usage_from_landed(landed: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Per (period, scope): landed reports with content, live Eval/Paid counts and live Paid sums."""
    parsed = parsed if parsed is not None else mail.parse_reports(landed)
    reports = (
        landed.filter(F.col("content").isNotNull())
        .select(F.add_months("anchor", -1).alias("period"), _scope_of(F.col("deployment")).alias("scope"), "deployment", "anchor")
        .filter(F.col("scope").isNotNull())
        .groupBy("period", "scope")
        .agg(F.count(F.lit(1)).alias("reports"))
    )
    live_paid = is_live() & F.coalesce(F.col("customer_type") == F.lit("Paid"), F.lit(False))
    sums = (
        parsed.select(
            F.add_months("anchor", -1).alias("period"),
            _scope_of(F.col("deployment")).alias("scope"),
            "customer_state",
            "customer_type",
            *[c for _, c in USAGE_COLUMNS],
        )
        .filter(F.col("scope").isNotNull())
        .groupBy("period", "scope")
        .agg(
            F.count_if(is_live() & F.coalesce(F.col("customer_type") == F.lit("Eval"), F.lit(False))).alias("eval_count"),
            F.count_if(live_paid).alias("paid_count"),
            *[sum_or_zero(F.when(live_paid, number_or_zero(src))).alias(name) for name, src in USAGE_COLUMNS],
        )
    )
    joined = reports.join(sums, ["period", "scope"], "left")
    return joined.select(
        "period",
        "scope",
        "reports",
        F.coalesce("eval_count", F.lit(0)).cast("bigint").alias("eval_count"),
        F.coalesce("paid_count", F.lit(0)).cast("bigint").alias("paid_count"),
        *[F.coalesce(name, F.lit(0)).cast(SUM_TYPE).alias(name) for name, _ in USAGE_COLUMNS],
    )


REPORTS = ("public_ledger", "gov_ledger", "gov_cost_matrix", "account_cost_matrix")


def _cells(df: DataFrame, report: str, labels: Sequence[str]) -> DataFrame:
    """A ledger row as one cell for each of its figures; ``labels`` are its other columns."""
    figures = [c for c in df.columns if c not in labels]
    return df.select(
        F.lit(report).alias("report"),
        "period",
        F.lit(None).cast("string").alias("entity"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast(SUM_TYPE).alias("value")) for m in figures])),
    )


def report_cells(
    items: DataFrame,
    history: DataFrame,
    period: dt.date,
    figures: DataFrame,
    public_usage: DataFrame,
    gov_usage: DataFrame,
    reports: Sequence[str] = REPORTS,
    run_date: dt.date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """One month's cells of the given reports: (report, period, entity, metric, value).

    ``figures`` and the usages are per-period billing and usage figures of any months;
    ``history`` holds the cells that hand-kept figures are carried from.
    """
    month = F.col("period") == lit_date(period)
    parts = {
        "public_ledger": lambda: _cells(ledgers.public_ledger(None, items, history, period, figures, public_usage), "public_ledger", ("period", "label")),
        "gov_ledger": lambda: _cells(
            ledgers.gov_ledger(None, items, history, period, run_date, figures, gov_usage), "gov_ledger", ("period", "month_end", "run_date")
        ),
        "gov_cost_matrix": lambda: ledgers.gov_cost_matrix(None, items, history, period, figures, gov_usage).filter(month).select(
            F.lit("gov_cost_matrix").alias("report"), "period", F.lit(None).cast("string").alias("entity"), "metric", "value"
        ),
        "account_cost_matrix": lambda: ledgers.account_cost_matrix(items, history, period, figures).filter(month).select(
            F.lit("account_cost_matrix").alias("report"), "period", F.col("linked_account").alias("entity"), "metric", "value"
        ),
    }
    return reduce(DataFrame.unionByName, [parts[report]() for report in reports])


def monthly_cogs_close(
    messages: DataFrame,
    blobs: DataFrame,
    items: DataFrame,
    history: DataFrame,
    period: dt.date = DEFAULT_PERIOD,
    run_date: dt.date = DEFAULT_RUN_DATE,
    landed: DataFrame | None = None,
    figures: DataFrame | None = None,
) -> DataFrame:
    """The new period's cells of the public ledger, government ledger and both cost matrices.

    ``figures`` may hold the month's billing figures, computed once and shared by
    every report region.
    """
    landed = landed if landed is not None else mail.land_reports(messages, blobs)
    usage = usage_from_landed(landed).filter(F.col("period") == lit_date(period))
    public_usage = usage.filter(F.col("scope") == F.lit("public")).drop("scope", "reports")
    gov_usage = usage.filter(F.col("scope") == F.lit("gov")).drop("scope", "reports")
    figures = figures if figures is not None else ledgers.report_figures(billing.month_lines(items, [period]))
    cells = report_cells(items, history, period, figures, public_usage, gov_usage, run_date=run_date)
    return cells.withColumn("value", F.col("value").cast("decimal(28,6)"))

"""Monthly ledgers and cost matrices: one new period beside the carried history.

Billing figures for a month are read from the current billing lines in a
single aggregation pass (one de-duplication of the lines, conditional sums for
every scope); usage figures come from the report files chosen for the month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.config import (
    ACCOUNT_COST,
    ACCOUNT_MATRIX_CARRY,
    ARCHIVE_STORAGE,
    DEFAULT_PERIOD,
    DEFAULT_RUN_DATE,
    GOV_COST,
    GOV_DEPLOYMENTS,
    GOV_LEDGER_CARRY,
    GOV_MATRIX_CARRY,
    LEDGER_FIRST_PERIOD,
    PUBLIC_COST,
    PUBLIC_DEPLOYMENTS,
    PUBLIC_LEDGER_CARRY,
    STANDARD_STORAGE,
)
from meterbook.functions.columns import SUM_TYPE, lit_date, period_label, sum_or_zero
from meterbook.operators import billing
from meterbook.operators.history import carried_values, current_cells
from meterbook.operators.usage import months, period_usage

USAGE_VALUES = ("licensed_users", "active_users", "storage_used_gb", "s3_usage_gb")


def period_billing_figures(lines: DataFrame, amounts: Mapping[str, Column] | None = None) -> DataFrame:
    """Per period: standard and archive storage usage (positive tag groups added) and every cost bucket.

    One pass over current lines: group by (period, tag) with conditional sums
    for every scope, then by period.  Storage usage keeps only tag groups
    whose sum is above 0, as the per-group figures do; a period without a
    positive group gets a null storage figure.  ``amounts`` names further sums
    that the same pass takes, each of what a line adds to it.
    """
    tag = billing.tag_value(ARCHIVE_STORAGE.tag_key)
    cost = F.coalesce(F.col("net_amortized_cost"), F.lit(0))
    aggs: list[Column] = [
        F.sum(F.when(billing.scope_filter(STANDARD_STORAGE), F.col("usage_quantity"))).alias("std"),
        F.sum(F.when(billing.scope_filter(ARCHIVE_STORAGE), F.col("usage_quantity"))).alias("gir"),
    ]
    cost_cols: list[str] = []
    for prefix, breakdown in (("public", PUBLIC_COST), ("gov", GOV_COST)):
        in_scope = billing.scope_filter(breakdown.scope)
        in_total = in_scope
        if breakdown.total_excludes:
            in_total = in_total & ~F.coalesce(F.col("service").isin(list(breakdown.total_excludes)), F.lit(False))
        aggs.append(F.sum(F.when(in_total, cost)).alias(f"{prefix}_total_cost"))
        cost_cols.append(f"{prefix}_total_cost")
        for name, service in breakdown.buckets:
            aggs.append(F.sum(F.when(in_scope & (F.col("service") == F.lit(service)), cost)).alias(f"{prefix}_{name}"))
            cost_cols.append(f"{prefix}_{name}")
    for name, amount in (amounts or {}).items():
        aggs.append(F.sum(amount).alias(name))
        cost_cols.append(name)
    per_tag = lines.groupBy("period", tag.alias("tag_value")).agg(*aggs)
    return per_tag.groupBy("period").agg(
        F.sum(F.when(F.col("std") > 0, F.col("std"))).cast(SUM_TYPE).alias("standard_storage_usage"),
        F.sum(F.when(F.col("gir") > 0, F.col("gir"))).cast(SUM_TYPE).alias("archive_storage_usage"),
        *[sum_or_zero(F.col(c)).alias(c) for c in cost_cols],
    )


def _cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """A period-level frame in long form: (metric, value) per column."""
    return df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast(SUM_TYPE).alias("value")) for c in columns]))
    )


def _fold(spark: SparkSession, period: dt.date, parts: Sequence[DataFrame], metrics: Sequence[str]) -> DataFrame:
    """Fold (metric, value) cells into one row for ``period``: one column per metric, null when absent.

    A global aggregation of conditional maxima always yields exactly one row,
    so every piece (usage, billing, carried figures) is attached without a join.
    """
    seed = spark.range(1).select(F.lit(None).cast("string").alias("metric"), F.lit(None).cast(SUM_TYPE).alias("value"))
    cells = seed
    for part in parts:
        cells = cells.unionByName(part)
    return cells.agg(*[F.max(F.when(F.col("metric") == F.lit(m), F.col("value"))).alias(m) for m in metrics]).select(
        lit_date(period).alias("period"), *metrics
    )


def _zero(c: str, dtype: str = SUM_TYPE) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast(dtype).alias(c)


USAGE_FIGURES = ("eval_count", "paid_count", *USAGE_VALUES)
PUBLIC_BILLING = ("standard_storage_usage", "archive_storage_usage", "public_total_cost", "public_s3_cost", "public_dynamodb_cost", "public_ec2_cost")
GOV_BILLING = ("gov_total_cost", "gov_s3_cost", "gov_dynamodb_cost", "gov_ec2_cost", "gov_rds_cost")


def report_figures(lines: DataFrame) -> DataFrame:
    """Per period, every billing figure that a ledger or cost matrix holds, from one pass over current lines."""
    return period_billing_figures(lines, {"/".join(cell): amount for cell, amount in billing.account_amounts().items()})


def _period_pieces(usage: DataFrame, figures: DataFrame, period: dt.date, billing_columns: Sequence[str]) -> list[DataFrame]:
    at = lit_date(period)
    return [_cells(usage.filter(F.col("period") == at), USAGE_FIGURES), _cells(figures.filter(F.col("period") == at), billing_columns)]


def _carried(history: DataFrame, carry, period: dt.date) -> DataFrame:
    return carried_values(history, carry.report, carry.metrics, period).select("metric", F.col("value").cast(SUM_TYPE))


def public_ledger(
    rows: DataFrame,
    items: DataFrame,
    history: DataFrame,
    period: dt.date = DEFAULT_PERIOD,
    figures: DataFrame | None = None,
    usage: DataFrame | None = None,
) -> DataFrame:
    """The month's public ledger row: usage totals, S3 usage, public costs and carried hand-kept figures.

    ``figures`` and ``usage`` may hold billing and usage figures of any periods (for
    example from the mailed reports); by default they come from the billing lines
    and the report rows.
    """
    spark = items.sparkSession
    figures = figures if figures is not None else period_billing_figures(billing.month_lines(items, [period]))
    usage = usage if usage is not None else period_usage(rows, PUBLIC_DEPLOYMENTS, period, period)
    pieces = _period_pieces(usage, figures, period, PUBLIC_BILLING) + [_carried(history, PUBLIC_LEDGER_CARRY, period)]
    row = _fold(spark, period, pieces, [*USAGE_FIGURES, *PUBLIC_BILLING, *PUBLIC_LEDGER_CARRY.metrics])
    return row.select(
        "period",
        period_label(F.col("period"), "month").alias("label"),
        *[_zero(c) for c in USAGE_VALUES],
        _zero("standard_storage_usage"),
        _zero("archive_storage_usage"),
        _zero("public_total_cost").alias("total_cost"),
        _zero("public_s3_cost").alias("s3_cost"),
        _zero("public_dynamodb_cost").alias("dynamodb_cost"),
        _zero("public_ec2_cost").alias("ec2_cost"),
        *[F.col(m) for m in PUBLIC_LEDGER_CARRY.metrics],
        _zero("eval_count", "bigint"),
        _zero("paid_count", "bigint"),
    )


def gov_ledger(
    rows: DataFrame,
    items: DataFrame,
    history: DataFrame,
    period: dt.date = DEFAULT_PERIOD,
    run_date: dt.date = DEFAULT_RUN_DATE,
    figures: DataFrame | None = None,
    usage: DataFrame | None = None,
) -> DataFrame:
    """The month's government ledger row: gov usage, gov costs without RDS and the carried support share."""
    spark = items.sparkSession
    figures = figures if figures is not None else period_billing_figures(billing.month_lines(items, [period]))
    usage = usage if usage is not None else period_usage(rows, GOV_DEPLOYMENTS, period, period)
    pieces = _period_pieces(usage, figures, period, GOV_BILLING) + [_carried(history, GOV_LEDGER_CARRY, period)]
    row = _fold(spark, period, pieces, [*USAGE_FIGURES, *GOV_BILLING, *GOV_LEDGER_CARRY.metrics])
    return row.select(
        "period",
        F.last_day("period").alias("month_end"),
        lit_date(run_date).alias("run_date"),
        *[_zero(c) for c in USAGE_VALUES],
        _zero("gov_total_cost").alias("total_cost"),
        _zero("gov_s3_cost").alias("s3_cost"),
        _zero("gov_dynamodb_cost").alias("dynamodb_cost"),
        _zero("gov_ec2_cost").alias("ec2_cost"),
        _zero("eval_count", "bigint"),
        _zero("paid_count", "bigint"),
        F.col("allocated_support_cost"),
    )


def _history_cells(history: DataFrame, report: str, period: dt.date) -> DataFrame:
    return current_cells(history.filter((F.col("report") == F.lit(report)) & (F.col("period") < lit_date(period))))


def gov_cost_matrix(
    rows: DataFrame,
    items: DataFrame,
    history: DataFrame,
    period: dt.date = DEFAULT_PERIOD,
    figures: DataFrame | None = None,
    usage: DataFrame | None = None,
) -> DataFrame:
    """The government cost matrix in long form: carried history plus the new month-end column."""
    spark = items.sparkSession
    figures = figures if figures is not None else period_billing_figures(billing.month_lines(items, [period]))
    usage = usage if usage is not None else period_usage(rows, GOV_DEPLOYMENTS, period, period)
    pieces = _period_pieces(usage, figures, period, GOV_BILLING) + [_carried(history, GOV_MATRIX_CARRY, period)]
    row = _fold(spark, period, pieces, [*USAGE_FIGURES, *GOV_BILLING, *GOV_MATRIX_CARRY.metrics])
    new_values = [
        ("total_cost", _zero("gov_total_cost")),
        ("s3_cost", _zero("gov_s3_cost")),
        ("dynamodb_cost", _zero("gov_dynamodb_cost")),
        ("ec2_cost", _zero("gov_ec2_cost")),
        ("rds_cost", _zero("gov_rds_cost")),
        *[(c, _zero(c)) for c in USAGE_VALUES],
        *[(m, F.col(m).cast(SUM_TYPE)) for m in GOV_MATRIX_CARRY.metrics],
    ]
    new = row.select(
        "period",
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), v.alias("value")) for m, v in new_values])),
    ).select("metric", "period", "value")
    old = _history_cells(history, GOV_MATRIX_CARRY.report, period).select("metric", "period", F.col("value").cast(SUM_TYPE))
    both = old.unionByName(new)
    return both.select(
        "metric",
        "period",
        F.last_day("period").alias("month_end"),
        period_label(F.last_day("period"), "day").alias("label"),
        "value",
    )


def account_cost_matrix(
    items: DataFrame,
    history: DataFrame,
    period: dt.date = DEFAULT_PERIOD,
    figures: DataFrame | None = None,
) -> DataFrame:
    """The per-account cost matrix in long form: a block of five costs and the budget per account."""
    accounts = list(ACCOUNT_COST.scope.accounts)
    figures = figures if figures is not None else report_figures(billing.month_lines(items, [period]))
    costs = billing.account_rows(figures.filter(F.col("period") == lit_date(period)), ACCOUNT_COST)
    metrics = ["total_cost"] + [name for name, _ in ACCOUNT_COST.buckets]
    per_account = costs.select(
        "linked_account",
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics])),
    )
    # Every account gets the five costs for the new month, zero when it has no lines.
    grid = items.sparkSession.range(1).select(
        F.inline(
            F.array(
                *[F.struct(F.lit(a).alias("linked_account"), F.lit(m).alias("metric")) for a in accounts for m in metrics]
            )
        )
    )
    new_costs = grid.join(per_account, ["linked_account", "metric"], "left").select(
        "linked_account", "metric", lit_date(period).alias("period"), _zero("value")
    )
    budget = carried_values(history, ACCOUNT_MATRIX_CARRY.report, ACCOUNT_MATRIX_CARRY.metrics, period, by_entity=True)
    budget_grid = items.sparkSession.range(1).select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(a).alias("linked_account"), F.lit(m).alias("metric"))
                    for a in accounts
                    for m in ACCOUNT_MATRIX_CARRY.metrics
                ]
            )
        )
    )
    new_budget = budget_grid.join(
        budget.withColumnRenamed("entity", "linked_account"), ["linked_account", "metric"], "left"
    ).select("linked_account", "metric", lit_date(period).alias("period"), F.col("value").cast(SUM_TYPE))
    old = _history_cells(history, ACCOUNT_MATRIX_CARRY.report, period).filter(F.col("entity").isin(accounts)).select(
        F.col("entity").alias("linked_account"), "metric", "period", F.col("value").cast(SUM_TYPE)
    )
    both = old.unionByName(new_costs).unionByName(new_budget)
    return both.select("linked_account", "metric", "period", F.last_day("period").alias("month_end"), "value")


def matrix_wide(long: DataFrame, row_keys: Sequence[str], periods: Sequence[dt.date]) -> DataFrame:
    """Publish a long matrix as one column per month-end, oldest first.

    The month list is passed in (it is the calendar of the report, a few dozen
    values), so the pivot needs no extra pass to discover its columns.
    """
    ordered = sorted(periods)
    return (
        long.groupBy(*row_keys)
        .pivot("period", ordered)
        .agg(F.first("value"))
        .select(*row_keys, *[F.col(str(p)).alias(dt.date(p.year, p.month, 1).strftime("%Y-%m")) for p in ordered])
    )


def align_period_metrics(
    rows: DataFrame,
    items: DataFrame,
    first: dt.date = LEDGER_FIRST_PERIOD,
    last: dt.date = DEFAULT_PERIOD,
    lines: DataFrame | None = None,
) -> DataFrame:
    """One row per month: public and gov usage beside storage usage and total costs."""
    spark = rows.sparkSession
    lines = lines if lines is not None else billing.current_lines(items)
    public = period_usage(rows, PUBLIC_DEPLOYMENTS, first, last).select(
        "period", F.col("licensed_users").alias("public_licensed_users"), F.col("s3_usage_gb").alias("public_s3_usage_gb")
    )
    gov = period_usage(rows, GOV_DEPLOYMENTS, first, last).select(
        "period", F.col("licensed_users").alias("gov_licensed_users"), F.col("s3_usage_gb").alias("gov_s3_usage_gb")
    )
    bill = period_billing_figures(lines).select(
        "period", "standard_storage_usage", "archive_storage_usage", "public_total_cost", "gov_total_cost"
    )
    out = months(spark, first, last).join(public, "period", "left").join(gov, "period", "left").join(bill, "period", "left")
    return out.select(
        "period",
        *[F.col(c).cast(SUM_TYPE) for c in (
            "public_licensed_users", "public_s3_usage_gb", "gov_licensed_users", "gov_s3_usage_gb",
            "standard_storage_usage", "archive_storage_usage", "public_total_cost", "gov_total_cost",
        )],
    )


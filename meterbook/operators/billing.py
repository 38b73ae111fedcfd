"""Billing: current line versions, scopes, monthly usage and cost breakdowns.

Lines are delivered more than once and restated; the current version of a line
is its row with the latest ``bill_loaded_at``.  ``row_number() = 1`` over the
line id lets Spark drop older versions inside each task before the shuffle.
Every figure is an exact decimal sum; a cost scope is a boolean column, and a
breakdown computes every bucket in one aggregation pass with conditional sums.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.config import (
    ACCOUNT_COST,
    ARCHIVE_STORAGE,
    GOV_COST,
    PUBLIC_COST,
    SERVICE_TAG,
    STANDARD_STORAGE,
    BillingScope,
    CostBreakdown,
)
from meterbook.functions.columns import SUM_TYPE, lit_date, month_start, sum_or_zero, utc_midnight

BILLING_COLUMNS = (
    "line_item_id",
    "usage_date",
    "linked_account",
    "region",
    "service",
    "usage_type",
    "usage_type_group",
    "operation",
    "record_type",
    "tags",
    "usage_quantity",
    "net_amortized_cost",
    "bill_loaded_at",
)


def current_lines(items: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The latest version of every billing line, with ``period`` (its usage month).

    ``columns`` prunes the read to what the caller needs; the line id and load
    time are always kept.  Repeated copies of a version are equal, so any one
    of them is the version.
    """
    keep = list(dict.fromkeys(["line_item_id", "bill_loaded_at", *(columns or BILLING_COLUMNS)]))
    latest = Window.partitionBy("line_item_id").orderBy(F.col("bill_loaded_at").desc())
    return (
        items.select(*keep)
        .withColumn("_version", F.row_number().over(latest))
        .filter(F.col("_version") == 1)
        .drop("_version")
        .withColumn("period", month_start("usage_date"))
    )


def month_lines(items: DataFrame, periods: Sequence[dt.date], columns: Sequence[str] | None = None) -> DataFrame:
    """The current lines of some months, as ``current_lines`` gives them, read from those months.

    Only rows dated in the months are read whole and de-duplicated; the filter
    reaches the scan.  A restatement may have moved a line to another month since,
    so the other months are asked, by line id and load time alone, for later versions.
    """
    months = sorted(set(periods))
    if not months:
        return current_lines(items, columns).limit(0)
    # Months in a row are one range, so that a long list stays a short filter.
    inside = None
    while months:
        first, after = months[0], next_month(months.pop(0))
        while months and months[0] == after:
            after = next_month(months.pop(0))
        dated = (F.col("usage_date") >= lit_date(first)) & (F.col("usage_date") < lit_date(after))
        inside = dated if inside is None else inside | dated
    found = current_lines(items.filter(inside), columns)
    versions = items.filter(inside).groupBy("line_item_id").agg(F.max("bill_loaded_at").alias("_here"))
    elsewhere = items.filter(F.coalesce(~inside, F.lit(True))).select("line_item_id", F.col("bill_loaded_at").alias("_elsewhere"))
    moved = versions.join(elsewhere, "line_item_id").filter(F.col("_elsewhere") > F.col("_here")).select("line_item_id").distinct()
    return found.join(moved, "line_item_id", "left_anti")


def next_month(period: dt.date) -> dt.date:
    """The first day of the month after ``period``'s."""
    return dt.date(period.year + period.month // 12, period.month % 12 + 1, 1)


def scope_filter(scope: BillingScope) -> Column:
    """Boolean column: the line is inside the scope.

    Inclusion lists need a match (a null never matches); exclusion lists let a
    null through, as the remote "not" filters did.  Comparisons are exact.
    """
    cond = F.lit(True)

    def include(c: str, values) -> Column:
        return F.coalesce(F.col(c).isin(list(values)), F.lit(False))

    def exclude(c: str, values) -> Column:
        return ~F.coalesce(F.col(c).isin(list(values)), F.lit(False))

    if scope.accounts is not None:
        cond = cond & include("linked_account", scope.accounts)
    if scope.regions is not None:
        cond = cond & include("region", scope.regions)
    if scope.exclude_regions:
        cond = cond & exclude("region", scope.exclude_regions)
    if scope.services is not None:
        cond = cond & include("service", scope.services)
    if scope.exclude_record_types:
        cond = cond & exclude("record_type", scope.exclude_record_types)
    if scope.usage_types is not None:
        cond = cond & include("usage_type", scope.usage_types)
    if scope.usage_type_groups is not None:
        cond = cond & include("usage_type_group", scope.usage_type_groups)
    if scope.operations is not None:
        cond = cond & include("operation", scope.operations)
    if scope.tag_values is not None:
        cond = cond & F.coalesce(tag_value(scope.tag_key).isin(list(scope.tag_values)), F.lit(False))
    return cond


def tag_value(key: str = SERVICE_TAG) -> Column:
    """The tag's value as stored; null when the map or the key is missing."""
    return F.try_element_at(F.col("tags"), F.lit(key))


def _scope_columns(scope: BillingScope) -> list[str]:
    cols = ["usage_date", "record_type", "service", "linked_account", "region", "usage_quantity", "net_amortized_cost"]
    if scope.usage_types is not None:
        cols.append("usage_type")
    if scope.usage_type_groups is not None:
        cols.append("usage_type_group")
    if scope.operations is not None:
        cols.append("operation")
    cols.append("tags")
    return cols


def storage_usage(items: DataFrame, scope: BillingScope, lines: DataFrame | None = None) -> DataFrame:
    """Monthly usage quantity of a scope by service tag value; only groups above 0."""
    lines = lines if lines is not None else current_lines(items, _scope_columns(scope))
    return (
        lines.filter(scope_filter(scope))
        .groupBy("period", tag_value(scope.tag_key).alias("tag_value"))
        .agg(F.sum("usage_quantity").cast(SUM_TYPE).alias("usage_quantity"))
        .filter(F.col("usage_quantity") > 0)
    )


def standard_storage_usage(items: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    return storage_usage(items, STANDARD_STORAGE, lines)


def archive_storage_usage(items: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    return storage_usage(items, ARCHIVE_STORAGE, lines)


def last_group(usage: DataFrame) -> DataFrame:
    """Per period, the group with the greatest tag value (null first), with the group count and sum."""
    month = Window.partitionBy("period")
    last_first = month.orderBy(F.col("tag_value").desc_nulls_last())
    return (
        usage.withColumn("_rank", F.row_number().over(last_first))
        .withColumn("groups", F.count(F.lit(1)).over(month))
        .withColumn("total_usage", F.sum("usage_quantity").over(month).cast(SUM_TYPE))
        .filter(F.col("_rank") == 1)
        .select("period", "tag_value", "usage_quantity", "groups", "total_usage")
    )


def cost_breakdown(items: DataFrame, breakdown: CostBreakdown, lines: DataFrame | None = None) -> DataFrame:
    """Monthly net amortized cost of a scope: a total plus one column per service bucket.

    One row per month that has any current line, whatever its scope; a month
    with nothing in scope gets zeros.  All buckets come from one pass.
    """
    scope = breakdown.scope
    lines = lines if lines is not None else current_lines(items, _scope_columns(scope))
    in_scope = scope_filter(scope)
    cost = F.coalesce(F.col("net_amortized_cost"), F.lit(0))
    in_total = in_scope
    if breakdown.total_excludes:
        in_total = in_total & ~F.coalesce(F.col("service").isin(list(breakdown.total_excludes)), F.lit(False))
    aggs = [sum_or_zero(F.when(in_total, cost)).alias("total_cost")]
    for name, service in breakdown.buckets:
        aggs.append(sum_or_zero(F.when(in_scope & (F.col("service") == F.lit(service)), cost)).alias(name))
    return lines.groupBy("period").agg(*aggs)


def public_cost(items: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    return cost_breakdown(items, PUBLIC_COST, lines).select("period", "total_cost", "s3_cost", "dynamodb_cost", "ec2_cost")


def gov_cost(items: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    return cost_breakdown(items, GOV_COST, lines).select(
        "period", "total_cost", "s3_cost", "dynamodb_cost", "ec2_cost", "rds_cost"
    )


def account_cost(items: DataFrame, breakdown: CostBreakdown = ACCOUNT_COST, lines: DataFrame | None = None) -> DataFrame:
    """Monthly cost per reported account: one conditional-sum pass, then one row per account.

    Accounts are a setting, so each gets its own set of sums and the rows are
    stacked with ``inline``; every account gets a row for every month with lines.
    """
    scope = breakdown.scope
    lines = lines if lines is not None else current_lines(items, _scope_columns(scope))
    amounts = account_amounts(breakdown)
    wide = lines.groupBy("period").agg(*[sum_or_zero(amount).alias("/".join(cell)) for cell, amount in amounts.items()])
    return account_rows(wide, breakdown)


def account_rows(wide: DataFrame, breakdown: CostBreakdown = ACCOUNT_COST) -> DataFrame:
    """One row per account and period from per-period columns named ``<account>/<metric>``."""
    metrics = ["total_cost", *(name for name, _ in breakdown.buckets)]
    rows = F.array(
        *[
            F.struct(F.lit(account).alias("linked_account"), *[F.col(f"{account}/{name}").alias(name) for name in metrics])
            for account in breakdown.scope.accounts
        ]
    )
    return wide.select("period", F.inline(rows)).select("linked_account", "period", *metrics)


def account_amounts(breakdown: CostBreakdown = ACCOUNT_COST) -> dict[tuple[str, str], Column]:
    """Per reported account and cost metric, what a line adds to it; null when nothing."""
    cost = F.coalesce(F.col("net_amortized_cost"), F.lit(0))
    amounts = {}
    for account in breakdown.scope.accounts:
        is_account = scope_filter(breakdown.scope) & (F.col("linked_account") == F.lit(account))
        amounts[account, "total_cost"] = F.when(is_account, cost)
        for name, service in breakdown.buckets:
            amounts[account, name] = F.when(is_account & (F.col("service") == F.lit(service)), cost)
    return amounts


def monthly_service_cost(items: DataFrame, exclude_record_types: Sequence[str] = ("Credit", "Refund")) -> DataFrame:
    """Monthly cost, usage and line count per account, region and service over current lines."""
    lines = current_lines(items, ["usage_date", "linked_account", "region", "service", "record_type", "usage_quantity", "net_amortized_cost"])
    return (
        lines.filter(~F.coalesce(F.col("record_type").isin(list(exclude_record_types)), F.lit(False)))
        .groupBy("period", "linked_account", "region", "service")
        .agg(
            sum_or_zero(F.coalesce(F.col("net_amortized_cost"), F.lit(0))).alias("cost"),
            F.sum("usage_quantity").cast(SUM_TYPE).alias("usage_quantity"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def monthly_tag_cost(items: DataFrame, exclude_record_types: Sequence[str] = ("Credit", "Refund"), key: str = SERVICE_TAG) -> DataFrame:
    """Monthly cost, usage and line count per account and service tag value."""
    lines = current_lines(items, ["usage_date", "linked_account", "tags", "record_type", "usage_quantity", "net_amortized_cost"])
    return (
        lines.filter(~F.coalesce(F.col("record_type").isin(list(exclude_record_types)), F.lit(False)))
        .groupBy("period", "linked_account", tag_value(key).alias("tag_value"))
        .agg(
            sum_or_zero(F.coalesce(F.col("net_amortized_cost"), F.lit(0))).alias("cost"),
            F.sum("usage_quantity").cast(SUM_TYPE).alias("usage_quantity"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def restatement_audit(items: DataFrame) -> DataFrame:
    """Per usage month: lines, restated and re-delivered lines, cost moved by restatements, late lines.

    Repeated copies collapse in the map-side partial aggregation per version,
    so a line delivered very many times never reaches one task whole; the
    per-line step then sees one row per version.
    """
    per_version = (
        items.select("line_item_id", "bill_loaded_at", "usage_date", "net_amortized_cost")
        .groupBy("line_item_id", "bill_loaded_at")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.first("usage_date").alias("usage_date"),
            F.first(F.coalesce(F.col("net_amortized_cost"), F.lit(0))).alias("cost"),
        )
    )
    per_line = per_version.groupBy("line_item_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("copies").alias("copies"),
        F.min_by("cost", "bill_loaded_at").alias("first_cost"),
        F.max_by("cost", "bill_loaded_at").alias("current_cost"),
        F.max_by("usage_date", "bill_loaded_at").alias("usage_date"),
        F.max("bill_loaded_at").alias("loaded_at"),
    )
    period = month_start("usage_date")
    late_from = utc_midnight(F.date_add(F.add_months(period, 1), 7))
    return (
        per_line.withColumn("period", period)
        .groupBy("period")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("versions") > 1).alias("restated"),
            F.count_if(F.col("copies") > F.col("versions")).alias("redelivered"),
            sum_or_zero(F.when(F.col("versions") > 1, F.col("current_cost") - F.col("first_cost"))).alias("cost_delta"),
            F.count_if(F.col("loaded_at") >= late_from).alias("late"),
        )
    )


COST_RESPONSE_SCHEMA = (
    "ResultsByTime array<struct<TimePeriod: struct<Start: string, End: string>, "
    "Groups: array<struct<Keys: array<string>, Metrics: map<string, struct<Amount: string, Unit: string>>>>>>"
)


def flatten_cost_responses(responses: DataFrame, metric: str = "NetAmortizedCost") -> DataFrame:
    """Flatten saved grouped cost responses to (period, linked_account, service, amount).

    ``responses`` holds ``period``, ``linked_account`` and ``response`` (the
    saved JSON text).  A group without an amount counts as 0.
    """
    parsed = responses.select("period", "linked_account", F.from_json("response", COST_RESPONSE_SCHEMA).alias("r"))
    results = parsed.select("period", "linked_account", F.explode("r.ResultsByTime").alias("result"))
    groups = results.select("period", "linked_account", F.explode("result.Groups").alias("g"))
    return groups.select(
        "period",
        "linked_account",
        F.get(F.col("g.Keys"), 0).alias("service"),
        F.coalesce(
            F.try_element_at(F.col("g.Metrics"), F.lit(metric))["Amount"].try_cast(SUM_TYPE), F.lit(0).cast(SUM_TYPE)
        ).alias("amount"),
    )


def late_cost(items: DataFrame, exclude_record_types: Sequence[str] = ("Credit", "Refund"), close_day: int = 8) -> DataFrame:
    """Per usage month and account: cost of current lines, and the part that arrived after the month closed.

    A line is late when its current version was loaded at or after 00:00 UTC
    on day ``close_day`` of the month after its usage month.
    """
    lines = current_lines(items, ["usage_date", "linked_account", "record_type", "net_amortized_cost", "bill_loaded_at"])
    closed = utc_midnight(F.date_add(F.add_months(F.col("period"), 1), close_day - 1))
    late = F.col("bill_loaded_at") >= closed
    cost = F.coalesce(F.col("net_amortized_cost"), F.lit(0))
    return (
        lines.filter(~F.coalesce(F.col("record_type").isin(list(exclude_record_types)), F.lit(False)))
        .groupBy("period", "linked_account")
        .agg(
            sum_or_zero(cost).alias("cost"),
            sum_or_zero(F.when(late, cost)).alias("late_cost"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if(late).alias("late_lines"),
        )
        .select(
            "period",
            "linked_account",
            "cost",
            "late_cost",
            "lines",
            "late_lines",
            F.when(F.col("cost") != 0, F.col("late_cost").cast("double") / F.col("cost").cast("double")).alias("late_share"),
        )
    )

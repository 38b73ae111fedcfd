"""Published figures explained: what a workload costs, why costs changed, who was won or lost, and whether a month is complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbook.config import DEPLOYMENTS, GOV_COST, PUBLIC_COST
from meterbook.functions.columns import MEASURE_TYPE, SUM_TYPE, number_or_zero, sum_or_zero
from meterbook.operators import billing
from meterbook.operators.history import current_cells
from meterbook.operators.usage import is_live, period_usage_files
from meterbook.plans.close import REPORTS
from meterbook.sources.sinks import materialize


def workload_unit_cost(card: DataFrame, history: DataFrame, items: DataFrame) -> DataFrame:
    """Per workload and month: its share of the public deployment's cost, per active object and per licensed user.

    ``card`` is the newest month's scorecard; earlier months come from the published history.
    A month's cost is shared by storage, where null counts as 0; without any storage the
    cost is null.  Divisions by null or 0 give null.
    """
    metrics = ["active_objects", "licensed_users", "storage_gib"]
    newest = card.select("period", "workload", *[F.col(m).cast(MEASURE_TYPE).alias(m) for m in metrics])
    cells = current_cells(history.filter("report = 'workload_scorecard' and entity is not null"))
    past = cells.groupBy("period", F.col("entity").alias("workload")).agg(*[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in metrics])
    first = newest.agg(F.min("period")).scalar()
    rows = past.filter(F.col("period") < first).unionByName(newest).withColumn("storage_gib", F.coalesce("storage_gib", F.lit(0)).cast("double"))
    total = F.coalesce("total_cost", F.lit(0)).cast("double")
    share = F.try_divide(F.col("storage_gib"), F.sum("storage_gib").over(Window.partitionBy("period")))
    costs = billing.public_cost(items).select("period", "total_cost")
    return rows.withColumn("share", share).join(costs, "period", "left").select("*", (total * F.col("share")).alias("cost")).select(
        "period", "workload", "active_objects", "licensed_users", "cost",
        F.try_divide(F.col("cost"), F.col("active_objects").cast("double")).alias("cost_per_object"),
        F.try_divide(F.col("cost"), F.col("licensed_users").cast("double")).alias("cost_per_licensed_user"),
    )


def cost_change_drivers(items: DataFrame) -> DataFrame:
    """Per scope, month and service: how much of the cost change is usage, price, or items that started or ended.

    An item is an account, region and usage type of a service.  Where it was used in both months,
    more usage at the old price is the usage effect and the rest the price effect; elsewhere the
    whole change is the other effect.  The lines are reduced to items once; each item's
    month then counts as this month and as the month before the next one, without a join.
    """
    lines = billing.current_lines(items, ["usage_date", "linked_account", "region", "service", "usage_type", "record_type", "usage_quantity", "net_amortized_cost"])
    public = billing.scope_filter(PUBLIC_COST.scope) & ~F.coalesce(F.col("service").isin(list(PUBLIC_COST.total_excludes)), F.lit(False))
    scope = F.when(public, "public").when(billing.scope_filter(GOV_COST.scope), "gov")
    item = ["scope", "service", "linked_account", "region", "usage_type"]
    used = materialize(lines.withColumn("scope", scope).groupBy("period", *item).agg(
        F.sum("usage_quantity").cast(SUM_TYPE).alias("q"), sum_or_zero(F.col("net_amortized_cost")).alias("c")
    ))
    first, last = (used.agg(f("period")).scalar() for f in (F.min, F.max))
    zero = F.lit(0).cast(SUM_TYPE)
    months = F.array(
        F.struct(F.col("period").alias("month"), F.col("q").alias("q1"), F.col("c").alias("c1"), zero.alias("q0"), zero.alias("c0")),
        F.struct(F.add_months("period", 1).alias("month"), zero.alias("q1"), zero.alias("c1"), F.col("q").alias("q0"), F.col("c").alias("c0")),
    )
    both = used.filter("scope is not null").select(*item, F.inline(months)).filter((F.col("month") > first) & (F.col("month") <= last))
    both = both.groupBy("month", *item).agg(*[F.sum(c).cast(SUM_TYPE).alias(c) for c in ("q1", "c1", "q0", "c0")])
    q1, c1, q0, c0 = (F.col(c).cast("double") for c in ("q1", "c1", "q0", "c0"))
    steady = (F.col("q1") > 0) & (F.col("q0") > 0)
    effect = lambda value: F.round(F.coalesce(F.sum(F.when(steady, value)), F.lit(0.0)), 2)
    return both.groupBy("scope", F.col("month").alias("period"), "service").agg(
        sum_or_zero(F.col("c0")).alias("previous_cost"), sum_or_zero(F.col("c1")).alias("cost"),
        effect((q1 - q0) * F.try_divide(c0, q0)).alias("usage_effect"), effect(c1 - q1 * F.try_divide(c0, q0)).alias("price_effect"),
        sum_or_zero(F.when(~steady, F.col("c1") - F.col("c0"))).alias("other_effect"),
    )


def licensed_user_bridge(rows: DataFrame) -> DataFrame:
    """Per deployment and month: how paid licensed users grew from the month before, by what happened to their customers.

    Only months whose month before has reports too are compared.  Opening users plus those
    won, converted from trial and grown, minus those shrunk and lost, are the closing users.
    """
    files = period_usage_files(rows).select("deployment", "period", "file_name")
    paid = is_live() & (F.col("customer_type") == "Paid")
    per_file = rows.groupBy("file_name", "customer_id").agg(
        sum_or_zero(F.when(paid, number_or_zero("licensed_users"))).alias("users"), F.count_if(paid).alias("paid"),
        F.count_if(is_live() & (F.col("customer_type") == "Eval")).alias("trial"),
    )
    per_month = per_file.join(files, "file_name").groupBy("deployment", "period", "customer_id").agg(
        F.sum("users").alias("users"), (F.sum("paid") > 0).alias("pays"), (F.sum("trial") > 0).alias("tries")
    )
    state = F.struct("users", "pays", "tries")
    sides = F.array(
        F.struct(F.col("period").alias("month"), state.alias("now"), F.lit(None).alias("then")),
        F.struct(F.add_months("period", 1).alias("month"), F.lit(None).alias("now"), state.alias("then")),
    )
    moved = per_month.select("deployment", "customer_id", F.inline(sides)).groupBy("deployment", "month", "customer_id").agg(
        F.max("now").alias("now"), F.max("then").alias("then")
    )
    pays, paid_before = F.coalesce("now.pays", F.lit(False)), F.coalesce("then.pays", F.lit(False))
    tried, now, then = F.coalesce("then.tries", F.lit(False)), F.col("now.users"), F.col("then.users")
    figures = {
        "opening_users": F.when(paid_before, then), "won": F.when(pays & ~paid_before & ~tried, now), "converted": F.when(pays & ~paid_before & tried, now),
        "grown": F.when(pays & paid_before & (now > then), now - then), "shrunk": F.when(pays & paid_before & (now < then), then - now),
        "lost": F.when(~pays & paid_before, then), "closing_users": F.when(pays, now),
    }
    reported = files.select("deployment", "period").distinct()
    months = reported.join(reported.select("deployment", F.add_months("period", 1).alias("period")), ["deployment", "period"], "left_semi")
    sums = moved.groupBy("deployment", F.col("month").alias("period")).agg(*[sum_or_zero(v).alias(name) for name, v in figures.items()])
    return months.join(sums, ["deployment", "period"]).select("deployment", "period", *figures)


def close_readiness(landed: DataFrame, items: DataFrame, history: DataFrame) -> DataFrame:
    """Per month with billing: which mailed reports have landed, days without billing lines, and reports already published.

    A month is ready when its three reports landed with content and no day lacks billing.
    """
    days = billing.current_lines(items, ["usage_date"]).select("usage_date").distinct()
    billed = days.groupBy(F.trunc("usage_date", "month").alias("period")).agg(F.count(F.lit(1)).alias("days"))
    span = days.agg(F.trunc(F.min("usage_date"), "month").alias("first"), F.max("usage_date").alias("last")).filter("first is not null")
    months = span.select(F.explode(F.sequence("first", F.trunc("last", "month"), F.expr("interval 1 month"))).alias("period"))
    status = F.when(F.bool_or(F.col("content").isNotNull()), "landed").otherwise("no content")
    reports = landed.groupBy("period", "deployment").agg(status.alias("status")).groupBy("period").agg(
        *[F.max(F.when(F.col("deployment") == d, F.col("status"))).alias(f"{d}_report") for d in DEPLOYMENTS]
    )
    published = history.filter(F.col("report").isin(list(REPORTS))).groupBy("period").agg(F.count_distinct("report").alias("published"))
    missing = (F.dayofmonth(F.last_day("period")) - F.coalesce("days", F.lit(0))).cast("bigint")
    known = [F.coalesce(f"{d}_report", F.lit("missing")).alias(f"{d}_report") for d in DEPLOYMENTS]
    rows = months.join(billed, "period", "left").join(reports, "period", "left").join(published, "period", "left").select(
        "period", *known, missing.alias("billing_days_missing"), F.coalesce("published", F.lit(0)).cast("bigint").alias("published_reports")
    )
    complete = F.col("billing_days_missing") == 0
    for d in DEPLOYMENTS:
        complete = complete & (F.col(f"{d}_report") == "landed")
    return rows.withColumn("ready", complete)

"""The true-up: what published billing figures would be if their months were closed today."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.functions.columns import SUM_TYPE
from meterbook.operators import billing
from meterbook.operators.history import current_cells
from meterbook.plans.ledgers import report_figures

PUBLIC_COSTS = ("total_cost", "s3_cost", "dynamodb_cost", "ec2_cost")
GOV_COSTS = ("total_cost", "s3_cost", "dynamodb_cost", "ec2_cost")


def billing_sources() -> dict[tuple[str, str | None, str], str]:
    """For each published billing cell (report, entity, metric), the billing figure behind it."""
    sources: dict[tuple[str, str | None, str], str] = {("public_ledger", None, m): m for m in ("standard_storage_usage", "archive_storage_usage")}
    sources |= {("public_ledger", None, m): f"public_{m}" for m in PUBLIC_COSTS}
    sources |= {("gov_ledger", None, m): f"gov_{m}" for m in GOV_COSTS}
    sources |= {("gov_cost_matrix", None, m): f"gov_{m}" for m in (*GOV_COSTS, "rds_cost")}
    return sources | {("account_cost_matrix", *cell): "/".join(cell) for cell in billing.account_amounts()}


def published_billing_true_up(items: DataFrame, history: DataFrame) -> DataFrame:
    """Per published billing cell: its value, the value that current billing lines give now, and the difference.

    A null published value stays null and counts as 0 in the adjustment; a month
    without current lines gives 0.  All figures come from one pass over the current
    lines, which leaves one row a month; only that is joined to the history.
    """
    sources = billing_sources()
    columns = ["usage_date", "linked_account", "region", "service", "usage_type", "usage_type_group", "operation", "record_type", "tags", "usage_quantity", "net_amortized_cost"]
    figures = report_figures(billing.current_lines(items, columns))
    cells = F.array(*[
        F.struct(F.lit(report).alias("report"), F.lit(entity).cast("string").alias("entity"), F.lit(metric).alias("metric"), F.col(figure).cast(SUM_TYPE).alias("now"))
        for (report, entity, metric), figure in sources.items()
    ])
    now = figures.select("period", F.inline(cells)).alias("n")
    named = F.array(*[F.struct(F.lit(r).alias("report"), F.lit(e).cast("string").alias("entity"), F.lit(m).alias("metric")) for r, e, m in sources])
    published = current_cells(history).filter(F.array_contains(named, F.struct("report", "entity", "metric"))).alias("p")
    same = [F.col(f"p.{c}") == F.col(f"n.{c}") for c in ("report", "period", "metric")]
    both = published.join(now, [*same, F.col("p.entity").eqNullSafe(F.col("n.entity"))], "left")
    current = F.coalesce("now", F.lit(0)).cast(SUM_TYPE)
    return both.select(
        "p.report", "p.period", "p.entity", "p.metric",
        F.col("value").cast(SUM_TYPE).alias("published_value"),
        current.alias("current_value"),
        (current - F.coalesce("value", F.lit(0))).cast(SUM_TYPE).alias("adjustment"),
    )

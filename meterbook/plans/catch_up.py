"""Closing every month that a published report still misses, one after the other.

Months are closed oldest first, because a month's hand-kept figures are copied from
the months before it, those just closed included.  Each closed month is published at
once, so a run that stops midway goes on where it stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.config import GOV_DEPLOYMENTS, PUBLIC_DEPLOYMENTS
from meterbook.functions.columns import lit_date
from meterbook.operators import billing
from meterbook.operators.history import current_cells
from meterbook.operators.usage import period_usage
from meterbook.plans import ledgers
from meterbook.plans.close import REPORTS, report_cells
from meterbook.sources.sinks import path_exists, read_partitioned, staged, write_partitions

CLOSED_SCHEMA = "entity string, metric string, value decimal(38,6), updated_at timestamp, report string, period date"
MATRICES = {"gov_cost_matrix": ["metric"], "account_cost_matrix": ["entity", "metric"]}


def missing_months(history: DataFrame, end: dt.date) -> list[tuple[dt.date, list[str]]]:
    """The months up to ``end``, oldest first, that reports have no cell for since their first one.

    A report without any cell misses ``end`` alone.  The list is the reports'
    calendar: its length does not depend on the size of any table.
    """
    published = history.filter(F.col("report").isin(list(REPORTS))).select("report", "period").distinct().collect()
    months: dict[dt.date, list[str]] = {}
    for report in REPORTS:
        have = {r["period"] for r in published if r["report"] == report}
        month = min(have, default=end)
        while month <= end:
            if month not in have:
                months.setdefault(month, []).append(report)
            month = billing.next_month(month)
    return sorted(months.items())


def catch_up_close(
    spark: SparkSession, rows: DataFrame, items: DataFrame, history: DataFrame, path: str, end: dt.date
) -> DataFrame:
    """Close all missing months and return their cells.

    ``history`` is the published history that the run starts from, ``path`` the table of
    closed months, which may hold those of earlier runs: they count as published, so they
    are neither computed nor returned again.  Months that ``history`` holds never change.
    Both cost matrices are also published with one column for each month-end.

    The billing lines and usage reports of the missing months are read and added up once;
    each month then works on a few rows of figures.
    """

    def closed() -> DataFrame:
        if not path_exists(spark, path):
            return spark.createDataFrame([], CLOSED_SCHEMA)
        return read_partitioned(spark, path, CLOSED_SCHEMA)

    def published() -> DataFrame:
        return history.select("report", "period", "entity", "metric", "value", "updated_at").unionByName(closed())

    todo = missing_months(published(), end)
    if not todo:
        return closed().limit(0).select("report", "period", "entity", "metric", "value")
    months = [month for month, _ in todo]
    usages = [period_usage(rows, names, months[0], months[-1]) for names in (PUBLIC_DEPLOYMENTS, GOV_DEPLOYMENTS)]
    with (
        staged(spark, ledgers.report_figures(billing.month_lines(items, months)), path) as figures,
        staged(spark, usages[0], path) as public_usage,
        staged(spark, usages[1], path) as gov_usage,
    ):
        for month, reports in todo:
            cells = report_cells(items, published(), month, figures, public_usage, gov_usage, reports)
            write_partitions(cells.withColumn("updated_at", F.current_timestamp()).coalesce(1), path, ["report", "period"])
    for report, keys in MATRICES.items():
        if any(report in reports for _, reports in todo):
            long = current_cells(published().filter((F.col("report") == report) & (F.col("period") <= lit_date(end))))
            columns = sorted(r["period"] for r in long.select("period").distinct().collect())
            write_partitions(ledgers.matrix_wide(long, keys, columns).withColumn("through", lit_date(end)), f"{path}_{report}", ["through"])
    new = None
    for month, reports in todo:
        one = (F.col("period") == lit_date(month)) & F.col("report").isin(reports)
        new = one if new is None else new | one
    return closed().filter(new).select("report", "period", "entity", "metric", "value")

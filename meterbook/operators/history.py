"""Report history: current cell values, carry-forward and the last filled period.

The published reports are kept in long form, one row per (report, period,
entity, metric) cell and correction.  A cell's current value is its latest
correction; a new month starts as a copy of the last one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbook.config import DEFAULT_PERIOD
from meterbook.functions.columns import lit_date

CELL = ("report", "period", "entity", "metric")


def current_cells(history: DataFrame) -> DataFrame:
    """Per cell, the value and time of its latest correction (a null entity is its own value)."""
    latest = Window.partitionBy(*CELL).orderBy(F.col("updated_at").desc())
    return (
        history.withColumn("_rank", F.row_number().over(latest))
        .filter(F.col("_rank") == 1)
        .select("report", "period", "entity", "metric", "value", "updated_at")
    )


def carried_values(history: DataFrame, report: str, metrics: Sequence[str], before: dt.date, by_entity: bool = False) -> DataFrame:
    """Latest non-null current value of each metric in periods before ``before``.

    Returns (metric, value), or (entity, metric, value) with ``by_entity``.
    """
    keys = ["entity", "metric"] if by_entity else ["metric"]
    cells = current_cells(history.filter((F.col("report") == F.lit(report)) & (F.col("period") < lit_date(before))))
    return (
        cells.filter(F.col("metric").isin(list(metrics)) & F.col("value").isNotNull())
        .groupBy(*keys)
        .agg(F.max_by("value", "period").alias("value"))
    )


def carry_forward(history: DataFrame, end: dt.date = DEFAULT_PERIOD) -> DataFrame:
    """Every (report, entity, metric) for every month from the report's first period to ``end``.

    A month's value is its current value, else the latest earlier non-null
    value of the same series (``carried`` then true).  Each series is one
    window partition whose length is the number of months, not the data size.
    """
    cells = current_cells(history.filter(F.col("period") <= lit_date(end)))
    first = cells.groupBy("report").agg(F.min("period").alias("first_period"))
    series = cells.select("report", "entity", "metric").distinct().join(first, "report")
    calendar = series.select(
        "report",
        "entity",
        "metric",
        F.explode(F.sequence(F.col("first_period"), lit_date(end), F.expr("interval 1 month"))).alias("period"),
    )
    joined = calendar.join(
        cells.select("report", "entity", "metric", "period", F.col("value").alias("own")),
        (calendar["report"] == cells["report"])
        & calendar["entity"].eqNullSafe(cells["entity"])
        & (calendar["metric"] == cells["metric"])
        & (calendar["period"] == cells["period"]),
        "left",
    ).select(calendar["report"], calendar["entity"], calendar["metric"], calendar["period"], "own")
    so_far = Window.partitionBy("report", "entity", "metric").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    filled = F.last("own", ignorenulls=True).over(so_far)
    return joined.select(
        "report",
        "entity",
        "metric",
        "period",
        filled.alias("value"),
        (F.col("own").isNull() & filled.isNotNull()).alias("carried"),
    )


def latest_period(history: DataFrame) -> DataFrame:
    """Per report: the last period, its cells, how many hold a value, and the next period."""
    cells = current_cells(history)
    last = cells.groupBy("report").agg(F.max("period").alias("last_period"))
    in_last = cells.join(last, "report").filter(F.col("period") == F.col("last_period"))
    return (
        in_last.groupBy("report", "last_period")
        .agg(F.count(F.lit(1)).alias("cells"), F.count("value").alias("filled"))
        .select("report", "last_period", "cells", "filled", F.add_months("last_period", 1).alias("next_period"))
    )


def overlay(template: DataFrame, computed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Computed cells over a template: a computed cell wins (even when null), other template cells carry over.

    Both inputs hold ``keys`` and ``value``; the result holds one row per key
    present in either.  Keys are matched null-safely.
    """
    t = template.select(*keys, F.col("value").alias("_template"))
    c = computed.select(*[F.col(k).alias(f"_c_{k}") for k in keys], F.col("value").alias("_computed"), F.lit(True).alias("_has"))
    cond = None
    for k in keys:
        part = t[k].eqNullSafe(c[f"_c_{k}"])
        cond = part if cond is None else cond & part
    joined = t.join(c, cond, "full_outer")
    return joined.select(
        *[F.coalesce(F.col(f"_c_{k}"), F.col(k)).alias(k) for k in keys],
        F.when(F.col("_has"), F.col("_computed")).otherwise(F.col("_template")).alias("value"),
    )


def scorecard_trend(history: DataFrame, report: str = "workload_scorecard") -> DataFrame:
    """Month-over-month change of every published cell of a report.

    Per (entity, metric, period): the current value, the value of the calendar
    month before (null when that month is absent), their difference and the
    relative change (null when there is no earlier value or it is 0).  Each
    window partition is one series, as long as the number of months.
    """
    cells = current_cells(history.filter(F.col("report") == F.lit(report)))
    series = Window.partitionBy("entity", "metric").orderBy("period")
    prev_period = F.lag("period").over(series)
    prev_value = F.lag("value").over(series)
    with_prev = cells.select(
        "entity",
        "metric",
        "period",
        "value",
        F.when(prev_period == F.add_months(F.col("period"), -1), prev_value).alias("previous_value"),
    )
    change = (F.col("value") - F.col("previous_value")).cast("decimal(38,6)")
    return with_prev.select(
        "entity",
        "metric",
        "period",
        "value",
        "previous_value",
        change.alias("change"),
        F.when(F.col("previous_value") != 0, change.cast("double") / F.col("previous_value").cast("double")).alias("change_pct"),
    )

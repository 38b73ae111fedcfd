"""The workload scorecard: ten workload rows of tenants, users, objects and GiB.

Each source metric is already one row per shard (plus ``all``), so assembling
the scorecard only joins frames of a few rows; the heavy work is in the
per-tenant reductions of :mod:`meterbook.operators.workloads`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.config import ALL, DEFAULT_AS_OF, DEFAULT_PERIOD, SCORECARD_METRICS, SHARDS, WORKLOADS
from meterbook.functions.columns import lit_date
from meterbook.operators import workloads as wl
from meterbook.operators.history import current_cells, overlay

SCORECARD_COLUMNS = (
    "period",
    "workload",
    "suite",
    "tenants",
    "licensed_users",
    "active_users",
    "active_objects",
    "storage_gib",
)


def _suite_of_workload() -> Column:
    out = None
    for workload, suite in WORKLOADS:
        cond = F.col("workload") == F.lit(workload)
        out = F.when(cond, F.lit(suite)) if out is None else out.when(cond, F.lit(suite))
    return out


def scorecard_by_shard(
    tenants: DataFrame,
    licences: DataFrame,
    users: DataFrame,
    consumption: DataFrame,
    devices: DataFrame,
    resources: DataFrame,
    stats: DataFrame,
    as_of: int = DEFAULT_AS_OF,
    period: dt.date = DEFAULT_PERIOD,
    device_rollup: DataFrame | None = None,
) -> DataFrame:
    """One row per workload and shard (us0, ap1 and all); a missing figure is 0.

    ``device_rollup`` (from :func:`meterbook.operators.workloads.device_user_rollup`)
    may be given already materialised, so the device table is read once for the
    cloud-app and endpoint figures together.
    """
    apps = wl.cloud_app_usage(tenants, licences, users, devices, as_of, device_rollup).withColumnRenamed("app", "workload")
    resources_fig = wl.resource_usage(resources, licences, as_of)
    teams = wl.teams_usage(resources, stats, licences, as_of).withColumn("workload", F.lit("teams"))
    groups = (
        wl.group_count(resources)
        .join(wl.group_storage(stats).select("shard", "storage_gib"), "shard")
        .select(F.lit("groups").alias("workload"), "shard", F.col("groups").alias("active_objects"), "storage_gib")
    )
    objects = (
        apps.unionByName(resources_fig)
        .unionByName(teams.select("workload", "shard", "active_objects", "storage_gib"))
        .unionByName(groups)
        .withColumn("suite", _suite_of_workload())
    )
    suite_figs = wl.suite_tenants_and_seats(tenants, licences, as_of).join(
        wl.suite_active_users(tenants, licences, consumption, as_of), ["suite", "shard"]
    )
    suite_rows = objects.join(suite_figs, ["suite", "shard"], "left")
    endpoint = (
        wl.endpoint_tenants_and_seats(licences, as_of)
        .join(wl.endpoint_user_counts(users, licences, devices, as_of, device_rollup), "shard")
        .join(wl.endpoint_storage(users, licences, devices, as_of, device_rollup), "shard")
        .select(
            F.lit("endpoint").alias("workload"),
            F.lit("endpoint").alias("suite"),
            "shard",
            "tenants",
            F.col("seats").alias("licensed_users"),
            "active_users",
            F.col("device_owners").alias("active_objects"),
            "storage_gib",
        )
    )
    rows = suite_rows.select(
        "workload", "suite", "shard", "tenants", "licensed_users", "active_users", "active_objects", "storage_gib"
    ).unionByName(endpoint)
    return rows.select(
        lit_date(period).alias("period"),
        "workload",
        "suite",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("tenants", "licensed_users", "active_users", "active_objects")],
        F.coalesce(F.col("storage_gib"), F.lit(0.0)).cast("double").alias("storage_gib"),
        "shard",
    )


def workload_scorecard_by_shard(
    *tables: DataFrame, as_of: int = DEFAULT_AS_OF, period: dt.date = DEFAULT_PERIOD, device_rollup: DataFrame | None = None
) -> DataFrame:
    """The per-shard partials (us0 and ap1) of the scorecard."""
    return scorecard_by_shard(*tables, as_of=as_of, period=period, device_rollup=device_rollup).filter(F.col("shard").isin(list(SHARDS)))


def monthly_workload_scorecard(
    *tables: DataFrame, as_of: int = DEFAULT_AS_OF, period: dt.date = DEFAULT_PERIOD, device_rollup: DataFrame | None = None
) -> DataFrame:
    """The scorecard: every figure is the two shards added."""
    return (
        scorecard_by_shard(*tables, as_of=as_of, period=period, device_rollup=device_rollup)
        .filter(F.col("shard") == F.lit(ALL))
        .select(*SCORECARD_COLUMNS)
    )


def scorecard_cells(scorecard: DataFrame) -> DataFrame:
    """The scorecard in long form: (entity = workload, metric, value as decimal(28,6), rounded half up)."""
    cells = F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("decimal(28,6)").alias("value")) for m in SCORECARD_METRICS]
    )
    return scorecard.select(F.col("workload").alias("entity"), F.inline(cells))


def scorecard_snapshot(history: DataFrame, scorecard: DataFrame, period: dt.date = DEFAULT_PERIOD, report: str = "workload_scorecard") -> DataFrame:
    """The month's scorecard over the latest earlier month as template.

    Computed cells overwrite; hand-kept template cells (such as a unit cost)
    carry over with their value, null staying null.
    """
    earlier = history.filter((F.col("report") == F.lit(report)) & (F.col("period") < lit_date(period)))
    last = earlier.agg(F.max("period").alias("template_period"))
    template = current_cells(earlier.join(last, earlier["period"] == last["template_period"], "left_semi"))
    merged = overlay(template.select("entity", "metric", "value"), scorecard_cells(scorecard), ["entity", "metric"])
    return merged.select(
        F.lit(report).alias("report"),
        lit_date(period).alias("period"),
        "entity",
        "metric",
        F.col("value").cast("decimal(28,6)").alias("value"),
    )


def rewrite_scorecard(tenants, licences, users, consumption, devices, resources, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """The simpler scorecard variant: (workload, metric, value), both shards added.

    This variant reads unfiltered device and resource totals and products of
    per-shard aggregates (joins without predicates).  The published scorecard
    stays the source of truth.
    """
    from meterbook.operators.shards import shard_figures

    seats = wl.suite_tenants_and_seats(tenants, licences, as_of)
    consumption_n = shard_figures(consumption, [("consumption", F.lit(1), "count")], with_all=False)
    seated_x = (
        seats.filter(F.col("shard") != F.lit(ALL))
        .join(consumption_n, "shard")
        .groupBy("suite")
        .agg(F.sum(F.col("tenants") * F.col("consumption")).alias("seated_x_consumption"))
    )
    suite_all = seats.filter(F.col("shard") == F.lit(ALL)).join(seated_x, "suite")

    def long(df: DataFrame, source: Column, measures) -> DataFrame:
        return df.select(
            source.alias("workload"),
            F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in measures])),
        )

    figures = (
        long(suite_all, F.col("suite"), ["tenants", "licensed_users", "seated_x_consumption"])
        .unionByName(long(wl.enabled_device_totals(devices).filter(F.col("shard") == F.lit(ALL)), F.lit("devices"), ["devices", "storage_gib"]))
        .unionByName(long(wl.resource_totals(resources).filter(F.col("shard") == F.lit(ALL)), F.col("kind"), ["active_objects", "storage_gib"]))
        .unionByName(long(wl.group_count(resources).filter(F.col("shard") == F.lit(ALL)), F.lit("groups"), ["groups"]))
        .unionByName(long(wl.endpoint_tenants_and_seats(licences, as_of).filter(F.col("shard") == F.lit(ALL)), F.lit("endpoint"), ["tenants", "seats"]))
        .unionByName(
            long(
                wl.unjoined_totals(tenants, licences, users, consumption, devices, as_of).filter(F.col("shard") == F.lit(ALL)),
                F.lit("unjoined"),
                ["endpoint_users", "view_gib_x_users"],
            )
        )
    )
    return figures.withColumn("value", F.coalesce("value", F.lit(0.0)))

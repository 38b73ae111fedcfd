"""Licence and workload metrics of the tenant tables.

Joined metrics count a row once per qualifying licence row, as the published
definitions do.  Rather than materialising that fan-out, each metric first
reduces the big side (devices, consumption rows, resources) to one row per
tenant with partial aggregation, then multiplies by the tenant's licence-row
count.  That keeps the large shuffle keyed by tenant *and* user, collapses a
very large tenant map-side, and leaves only per-tenant rows for the licence join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.config import (
    CLOUD_APPS,
    DEFAULT_AS_OF,
    ENDPOINT_PLATFORMS,
    FOOTPRINT_DEVICE_APPS,
    FOOTPRINT_RESOURCE_KINDS,
    GROUP_STAT_KINDS,
    M365,
    RESOURCE_TOTAL_KINDS,
    RESOURCE_WORKLOADS,
    SUITES,
    CloudApp,
)
from meterbook.functions.columns import gib
from meterbook.operators.licensing import (
    commercial_licence_rows,
    endpoint_licence_rows,
    endpoint_valid,
    entitlement_flags,
    is_commercial,
    suite_valid,
    with_existing_tenant,
)
from meterbook.operators.shards import shard_figures


def _flag(c: str, value: int) -> Column:
    """``c = value``; null when ``c`` is null, which filters and counts treat as no match."""
    return F.col(c) == F.lit(value)


def _bytes(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


# --- suite tenants, seats and active users ---------------------------------


def suite_tenants_and_seats(tenants: DataFrame, licences: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per suite and shard: seated commercial licence rows of existing tenants, and their seats."""
    per_suite = F.array(
        *[
            F.struct(
                F.lit(s.name).alias("suite"),
                (suite_valid(s, as_of) & F.coalesce(F.col(s.seats) > 0, F.lit(False))).alias("valid"),
                F.col(s.seats).cast("bigint").alias("seats"),
            )
            for s in SUITES
        ]
    )
    rows = (
        with_existing_tenant(licences.filter(is_commercial()), tenants)
        .select("shard", F.inline(per_suite))
        .filter("valid")
    )
    return shard_figures(
        rows,
        [("tenants", F.lit(1), "count"), ("licensed_users", F.col("seats"), "sum")],
        key="suite",
        key_values=[s.name for s in SUITES],
    ).select("suite", "shard", "tenants", "licensed_users")


def suite_active_users(
    tenants: DataFrame, licences: DataFrame, consumption: DataFrame, as_of: int = DEFAULT_AS_OF
) -> DataFrame:
    """Per suite and shard: consuming rows of commercially licensed tenants, once per licence row."""
    consuming = consumption.groupBy("shard", "customerid").agg(
        *[F.count_if(_flag(s.state, 1)).alias(f"{s.name}_consuming") for s in SUITES]
    )
    lic = commercial_licence_rows(tenants, licences, as_of)
    joined = consuming.join(lic, ["shard", "customerid"])
    per_suite = F.array(
        *[
            F.struct(F.lit(s.name).alias("suite"), (F.col(f"{s.name}_consuming") * F.col(s.name)).alias("n"))
            for s in SUITES
        ]
    )
    rows = joined.select("shard", F.inline(per_suite))
    return shard_figures(rows, [("active_users", F.col("n"), "sum")], key="suite", key_values=[s.name for s in SUITES]).select(
        "suite", "shard", "active_users"
    )


# --- cloud apps (mailboxes and drives) ---------------------------------------


def _app_of_platform(apps: Sequence[CloudApp]) -> Column:
    out = None
    for a in apps:
        cond = F.col("cplatform") == F.lit(a.platform)
        out = F.when(cond, F.lit(a.name)) if out is None else out.when(cond, F.lit(a.name))
    return out


def device_user_rollup(devices: DataFrame, apps: Sequence[CloudApp] = CLOUD_APPS) -> DataFrame:
    """One pass over devices: per (shard, customerid, user_id, workload) counts and bytes.

    ``workload`` is the cloud app of a backed-up app device, or 'endpoint'
    for an endpoint platform; other devices are dropped.  The cloud-app and
    endpoint metrics all start from this frame, so inside one plan (the
    scorecard) the device table is scanned and shuffled once and the exchange
    is reused; partial aggregation collapses a user's devices map-side.
    """
    app_platforms = [a.platform for a in apps]
    backed_app = F.coalesce(F.col("cloudapp_backup_initiated"), F.lit(False)) & F.col("cplatform").isin(app_platforms)
    endpoint = F.col("cplatform").isin(list(ENDPOINT_PLATFORMS))
    workload = F.when(backed_app, _app_of_platform(apps)).when(endpoint, F.lit("endpoint"))
    return (
        # The platform list is a plain IN on a raw column, so the scan skips other devices.
        devices.filter(F.col("cplatform").isin(app_platforms + list(ENDPOINT_PLATFORMS)))
        .select("shard", "customerid", "user_id", workload.alias("workload"), "device_disabled", "fstotalu", "total_data_usage")
        .filter(F.col("workload").isNotNull())
        .groupBy("shard", "customerid", "user_id", "workload")
        .agg(
            F.count_if(_flag("device_disabled", 0)).alias("enabled"),
            F.coalesce(F.sum("fstotalu"), F.lit(0)).cast("bigint").alias("bytes"),
            F.coalesce(F.sum("total_data_usage"), F.lit(0)).cast("bigint").alias("data_bytes"),
        )
    )


def tenant_cloud_app_usage_bytes(
    tenants: DataFrame,
    licences: DataFrame,
    users: DataFrame,
    devices: DataFrame,
    as_of: int = DEFAULT_AS_OF,
    apps: Sequence[CloudApp] = CLOUD_APPS,
    rollup: DataFrame | None = None,
) -> DataFrame:
    """Per (app, shard, customerid): enabled backed-up accounts and bytes, times licence rows.

    A device counts when its user exists in the same shard and tenant; the
    semi-join is keyed by (shard, user, tenant), so one huge tenant spreads
    over many partitions.  Devices arrive already reduced per user and are
    then reduced per tenant before the licence join.
    """
    rollup = rollup if rollup is not None else device_user_rollup(devices)
    dev = rollup.filter(F.col("workload").isin([a.name for a in apps])).withColumnRenamed("workload", "app")
    owners = users.select("shard", F.col("id").alias("user_id"), "customerid")
    dev = dev.join(owners, ["shard", "user_id", "customerid"], "left_semi")
    per_tenant = dev.groupBy("app", "shard", "customerid").agg(
        F.sum("enabled").alias("enabled"), F.sum("bytes").alias("bytes")
    )
    lic = commercial_licence_rows(tenants, licences, as_of)
    mult = None
    for a in apps:
        cond = F.col("app") == F.lit(a.name)
        mult = F.when(cond, F.col(a.suite.name)) if mult is None else mult.when(cond, F.col(a.suite.name))
    return (
        per_tenant.join(lic, ["shard", "customerid"])
        .withColumn("licence_rows", mult)
        .filter(F.col("licence_rows") > 0)
        .select(
            "app",
            "shard",
            "customerid",
            (F.col("enabled") * F.col("licence_rows")).alias("active_objects"),
            (F.col("bytes") * F.col("licence_rows")).alias("bytes"),
        )
    )


def tenant_cloud_app_usage(tenants, licences, users, devices, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per tenant and cloud app: the enabled accounts and GiB behind the cloud app totals."""
    return tenant_cloud_app_usage_bytes(tenants, licences, users, devices, as_of).select(
        "app", "shard", "customerid", F.col("active_objects").cast("bigint"), gib(F.col("bytes")).alias("storage_gib")
    )


def cloud_app_usage(tenants, licences, users, devices, as_of: int = DEFAULT_AS_OF, rollup: DataFrame | None = None) -> DataFrame:
    """Per cloud app and shard (and ``all``): enabled accounts and their GiB."""
    rows = tenant_cloud_app_usage_bytes(tenants, licences, users, devices, as_of, rollup=rollup)
    return shard_figures(
        rows,
        [("active_objects", F.col("active_objects"), "sum"), ("storage_gib", F.col("bytes"), "bytes")],
        key="app",
        key_values=[a.name for a in CLOUD_APPS],
    ).select("app", "shard", "active_objects", "storage_gib")


# --- endpoint backups ----------------------------------------------------------


def endpoint_users(
    users: DataFrame, licences: DataFrame, devices: DataFrame, as_of: int = DEFAULT_AS_OF, rollup: DataFrame | None = None
) -> DataFrame:
    """Users whose tenant holds a live endpoint licence and who own an endpoint device.

    Both tests are existence tests (semi-joins), so no row multiplies.
    Returns (shard, customerid, id, enabled).
    """
    lic = endpoint_licence_rows(licences, as_of).select("shard", "customerid")
    rollup = rollup if rollup is not None else device_user_rollup(devices)
    owned = rollup.filter(F.col("workload") == F.lit("endpoint")).select("shard", F.col("user_id").alias("id"))
    return (
        users.join(lic, ["shard", "customerid"], "left_semi")
        .join(owned, ["shard", "id"], "left_semi")
        .select("shard", "customerid", "id", _flag("user_disabled", 0).alias("enabled"))
    )


def endpoint_user_counts(users, licences, devices, as_of: int = DEFAULT_AS_OF, rollup: DataFrame | None = None) -> DataFrame:
    """Per shard: distinct enabled endpoint users and distinct device owners (enabled or not)."""
    per_user = endpoint_users(users, licences, devices, as_of, rollup).groupBy("shard", "id").agg(F.bool_or("enabled").alias("enabled"))
    return shard_figures(
        per_user,
        [("active_users", F.when(F.col("enabled"), 1).otherwise(0), "sum"), ("device_owners", F.lit(1), "count")],
    )


def endpoint_active_users(users, licences, devices, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    return endpoint_user_counts(users, licences, devices, as_of).select("shard", F.col("active_users").alias("users"))


def endpoint_device_owners(users, licences, devices, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    return endpoint_user_counts(users, licences, devices, as_of).select("shard", F.col("device_owners").alias("users"))


def tenant_endpoint_storage_bytes(users, licences, devices, as_of: int = DEFAULT_AS_OF, rollup: DataFrame | None = None) -> DataFrame:
    """Per (shard, device customerid): endpoint data bytes of enabled users, once per licence row."""
    rollup = rollup if rollup is not None else device_user_rollup(devices)
    dev = rollup.filter(F.col("workload") == F.lit("endpoint"))
    enabled = users.filter(_flag("user_disabled", 0)).select("shard", F.col("id").alias("user_id"))
    per_tenant = (
        dev.join(enabled, ["shard", "user_id"], "left_semi")
        .groupBy("shard", "customerid")
        .agg(F.sum("data_bytes").alias("bytes"))
    )
    lic = endpoint_licence_rows(licences, as_of)
    return per_tenant.join(lic, ["shard", "customerid"]).select(
        "shard", "customerid", (F.col("bytes") * F.col("endpoint_rows")).alias("bytes")
    )


def endpoint_storage(users, licences, devices, as_of: int = DEFAULT_AS_OF, rollup: DataFrame | None = None) -> DataFrame:
    rows = tenant_endpoint_storage_bytes(users, licences, devices, as_of, rollup)
    return shard_figures(rows, [("storage_gib", F.col("bytes"), "bytes")]).select("shard", "storage_gib")


def endpoint_tenants_and_seats(licences: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per shard: live endpoint licence rows (not distinct tenants) and their seats."""
    rows = licences.filter(endpoint_valid(as_of))
    return shard_figures(
        rows, [("tenants", F.lit(1), "count"), ("seats", F.col("total_device_users"), "sum")]
    ).select("shard", "tenants", "seats")


def tenant_endpoint_usage(users, licences, devices, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per tenant: endpoint users, device owners and endpoint GiB; shard sums equal the shard figures."""
    people = (
        endpoint_users(users, licences, devices, as_of)
        .groupBy("shard", "customerid", "id")
        .agg(F.bool_or("enabled").alias("enabled"))
        .groupBy("shard", "customerid")
        .agg(F.count_if("enabled").alias("active_users"), F.count(F.lit(1)).alias("device_owners"))
    )
    storage = tenant_endpoint_storage_bytes(users, licences, devices, as_of)
    joined = people.join(storage, ["shard", "customerid"], "full_outer")
    return joined.select(
        "shard",
        "customerid",
        F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
        F.coalesce("device_owners", F.lit(0)).cast("bigint").alias("device_owners"),
        gib(F.coalesce("bytes", F.lit(0))).alias("storage_gib"),
    ).filter((F.col("active_users") != 0) | (F.col("device_owners") != 0) | (F.col("storage_gib") != 0))


def approx_endpoint_users(users, licences, devices, as_of: int = DEFAULT_AS_OF, lg_k: int = 14) -> DataFrame:
    """Approximate distinct enabled endpoint users per tenant (HyperLogLog sketch).

    A sketch stays small for a small tenant, whose count is then exact, and has
    a fixed most size for one with millions of users.
    """
    return (
        endpoint_users(users, licences, devices, as_of)
        .filter("enabled")
        .groupBy("shard", "customerid")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", F.lit(lg_k))).cast("bigint").alias("users_estimate"))
    )


# --- cloud resources ---------------------------------------------------------


def tenant_resource_usage_bytes(resources: DataFrame, licences: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per (workload, shard, customerid) of entitled resources: configured count and bytes.

    Resources are reduced per tenant first, then joined to one entitlement row
    per tenant, so several licence rows never multiply a resource.
    """
    workload = None
    for w in RESOURCE_WORKLOADS:
        cond = F.col("kind") == F.lit(w.kind)
        if w.needs_enabled:
            cond = cond & _flag("enabled", 1)
        workload = F.when(cond, F.lit(w.name)) if workload is None else workload.when(cond, F.lit(w.name))
    per_tenant = (
        resources.filter(F.col("customerid").isNotNull() & F.col("kind").isin([w.kind for w in RESOURCE_WORKLOADS]))
        .select("shard", "customerid", workload.alias("workload"), "configured", "fstotalu")
        .filter(F.col("workload").isNotNull())
        .groupBy("shard", "customerid", "workload")
        .agg(
            F.count_if(_flag("configured", 1)).alias("configured"),
            F.coalesce(F.sum("fstotalu"), F.lit(0)).cast("bigint").alias("bytes"),
        )
    )
    flags = entitlement_flags(licences, as_of)
    entitled = None
    for w in RESOURCE_WORKLOADS:
        cond = F.col("workload") == F.lit(w.name)
        entitled = F.when(cond, F.col(w.suite.name)) if entitled is None else entitled.when(cond, F.col(w.suite.name))
    return per_tenant.join(flags, ["shard", "customerid"]).filter(F.coalesce(entitled, F.lit(False))).select(
        "workload", "shard", "customerid", "configured", "bytes"
    )


def tenant_resource_usage(resources: DataFrame, licences: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per tenant and resource workload: configured entitled resources and GiB of all entitled ones."""
    return tenant_resource_usage_bytes(resources, licences, as_of).select(
        "workload", "shard", "customerid", F.col("configured").cast("bigint").alias("active_objects"), gib(F.col("bytes")).alias("storage_gib")
    )


def resource_usage(resources: DataFrame, licences: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per resource workload and shard: configured entitled resources and GiB of all entitled ones."""
    rows = tenant_resource_usage_bytes(resources, licences, as_of)
    return shard_figures(
        rows,
        [("active_objects", F.col("configured"), "sum"), ("storage_gib", F.col("bytes"), "bytes")],
        key="workload",
        key_values=[w.name for w in RESOURCE_WORKLOADS],
    ).select("workload", "shard", "active_objects", "storage_gib")


def _team_pairs(resources: DataFrame, stats: DataFrame, licences: DataFrame, as_of: int):
    entitled = entitlement_flags(licences, as_of).filter(F.col(M365.name)).select("shard", "customerid")
    teams = (
        resources.filter((F.col("kind") == F.lit("team")) & _flag("enabled", 1))
        .join(entitled, ["shard", "customerid"], "left_semi")
        .select("shard", "id", "configured", "fstotalu")
    )
    per_team_stats = (
        stats.filter(F.col("kind") == F.lit("conversation"))
        .join(entitled, ["shard", "customerid"], "left_semi")
        .groupBy("shard", F.col("teamid").alias("id"))
        .agg(F.count(F.lit(1)).alias("stat_rows"), F.coalesce(F.sum("fstotalu"), F.lit(0)).cast("bigint").alias("stat_bytes"))
    )
    return teams, per_team_stats


def teams_usage(resources: DataFrame, stats: DataFrame, licences: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per shard: configured (team, stat row) pairs and team plus stat bytes, once per stat row.

    Stats are reduced to (rows, bytes) per team before the join, so the join
    emits one row per team instead of one per stat row.
    """
    teams, per_team_stats = _team_pairs(resources, stats, licences, as_of)
    pairs = teams.join(per_team_stats, ["shard", "id"])
    return shard_figures(
        pairs,
        [
            ("active_objects", F.when(_flag("configured", 1), F.col("stat_rows")).otherwise(0), "sum"),
            ("storage_gib", _bytes("fstotalu") * F.col("stat_rows") + F.col("stat_bytes"), "bytes"),
        ],
    ).select("shard", "active_objects", "storage_gib")


def teams_usage_per_team(resources: DataFrame, stats: DataFrame, licences: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Teams usage counting each joined team once rather than once per stat row."""
    teams, per_team_stats = _team_pairs(resources, stats, licences, as_of)
    one_per_team = teams.groupBy("shard", "id").agg(
        F.bool_or(_flag("configured", 1)).alias("configured"), F.max(_bytes("fstotalu")).alias("team_bytes")
    )
    joined = one_per_team.join(per_team_stats, ["shard", "id"])
    return shard_figures(
        joined,
        [
            ("active_objects", F.when(F.col("configured"), 1).otherwise(0), "sum"),
            ("storage_gib", F.col("team_bytes") + F.col("stat_bytes"), "bytes"),
        ],
    ).select("shard", "active_objects", "storage_gib")


def group_count(resources: DataFrame) -> DataFrame:
    """Per shard: configured Microsoft 365 groups, with no licence test."""
    rows = resources.filter((F.col("kind") == F.lit("group")) & _flag("configured", 1))
    return shard_figures(rows, [("groups", F.lit(1), "count")]).select("shard", "groups")


def group_storage(stats: DataFrame) -> DataFrame:
    """Per shard: GiB of group metadata, planner and gmb stats, and their sum, unfiltered."""
    kinds = [k for k, _ in GROUP_STAT_KINDS]
    rows = stats.filter(F.col("kind").isin(kinds))
    out = shard_figures(
        rows,
        [(col, F.when(F.col("kind") == F.lit(kind), F.col("fstotalu")), "bytes") for kind, col in GROUP_STAT_KINDS],
    )
    total = None
    for _, col in GROUP_STAT_KINDS:
        total = F.col(col) if total is None else total + F.col(col)
    return out.select("shard", *[c for _, c in GROUP_STAT_KINDS], total.alias("storage_gib"))


# --- unfiltered variants kept for reconciliation -------------------------------


def enabled_device_totals(devices: DataFrame) -> DataFrame:
    """Per shard: all enabled devices and their GiB, with no licence or platform test."""
    rows = devices.filter(_flag("device_disabled", 0))
    return shard_figures(rows, [("devices", F.lit(1), "count"), ("storage_gib", F.col("fstotalu"), "bytes")]).select(
        "shard", "devices", "storage_gib"
    )


def resource_totals(resources: DataFrame, kinds: Sequence[str] = RESOURCE_TOTAL_KINDS) -> DataFrame:
    """Per kind and shard: configured count and GiB of all rows, no licence or enabled filter."""
    rows = resources.filter(F.col("kind").isin(list(kinds)))
    return shard_figures(
        rows,
        [("active_objects", F.when(_flag("configured", 1), 1).otherwise(0), "sum"), ("storage_gib", F.col("fstotalu"), "bytes")],
        key="kind",
        key_values=list(kinds),
    ).select("kind", "shard", "active_objects", "storage_gib")


def unjoined_totals(tenants, licences, users, consumption, devices, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Products of per-shard aggregates that a join without predicates computes.

    Never a scorecard value; kept to reconcile against figures computed that
    way.  Each factor is a per-shard aggregate, so no cross product is built.
    """
    seated = (
        with_existing_tenant(licences.filter(is_commercial()), tenants)
        .filter(suite_valid(M365, as_of) & F.coalesce(F.col(M365.seats) > 0, F.lit(False)))
    )
    seated_n = shard_figures(seated, [("seated", F.lit(1), "count")], with_all=False)
    consumption_n = shard_figures(consumption, [("consumption", F.lit(1), "count")], with_all=False)
    lic = endpoint_licence_rows(licences, as_of)
    ep_users = users.join(lic.select("shard", "customerid"), ["shard", "customerid"], "left_semi").select("shard", "id").distinct()
    ep_users_n = shard_figures(ep_users, [("endpoint_users", F.lit(1), "count")], with_all=False)
    device_n = shard_figures(devices, [("devices", F.lit(1), "count")], with_all=False)
    view_bytes = (
        devices.groupBy("shard", "customerid")
        .agg(F.coalesce(F.sum("total_data_usage"), F.lit(0)).cast("bigint").alias("bytes"))
        .join(lic, ["shard", "customerid"])
        .select("shard", (F.col("bytes") * F.col("endpoint_rows")).alias("bytes"))
    )
    view_bytes_n = shard_figures(view_bytes, [("view_bytes", F.col("bytes"), "sum")], with_all=False)
    users_n = shard_figures(users, [("users", F.lit(1), "count")], with_all=False)
    per_shard = (
        seated_n.join(consumption_n, "shard")
        .join(ep_users_n, "shard")
        .join(device_n, "shard")
        .join(view_bytes_n, "shard")
        .join(users_n, "shard")
        .select(
            "shard",
            (F.col("seated") * F.col("consumption")).alias("seated_x_consumption"),
            F.when(F.col("devices") > 0, F.col("endpoint_users")).otherwise(0).alias("endpoint_users"),
            (F.col("view_bytes").cast("decimal(38,0)") * F.col("users").cast("decimal(38,0)")).alias("view_x_users"),
        )
    )
    return shard_figures(
        per_shard,
        [
            ("seated_x_consumption", F.col("seated_x_consumption"), "sum"),
            ("endpoint_users", F.col("endpoint_users"), "sum"),
            ("view_gib_x_users", F.col("view_x_users"), "bytes"),
        ],
    ).select("shard", "seated_x_consumption", "endpoint_users", "view_gib_x_users")


# --- device and tenant footprints ----------------------------------------------


def platform_device_summary(devices: DataFrame) -> DataFrame:
    """Per shard and platform (as stored, null its own group): counts and GiB in one pass."""
    return devices.groupBy("shard", "cplatform").agg(
        F.count(F.lit(1)).alias("devices"),
        F.count_if(_flag("device_disabled", 0)).alias("enabled"),
        F.count_if(F.coalesce(F.col("cloudapp_backup_initiated"), F.lit(False))).alias("backup_initiated"),
        gib(F.coalesce(F.sum("fstotalu"), F.lit(0))).alias("storage_gib"),
        gib(F.coalesce(F.sum("total_data_usage"), F.lit(0))).alias("data_gib"),
    )


def tenant_workload_bytes(devices: DataFrame, resources: DataFrame, stats: DataFrame) -> DataFrame:
    """Per (shard, customerid, workload): source rows and bytes, no licence or state test."""
    device_workload = None
    for name, platform in FOOTPRINT_DEVICE_APPS:
        cond = F.col("cplatform") == F.lit(platform)
        device_workload = F.when(cond, F.lit(name)) if device_workload is None else device_workload.when(cond, F.lit(name))
    is_endpoint = F.col("cplatform").isin(list(ENDPOINT_PLATFORMS))
    device_workload = device_workload.when(is_endpoint, F.lit("endpoint"))
    platforms = [p for _, p in FOOTPRINT_DEVICE_APPS] + list(ENDPOINT_PLATFORMS)
    dev = devices.filter(F.col("cplatform").isin(platforms) & F.col("customerid").isNotNull()).select(
        "shard",
        "customerid",
        device_workload.alias("workload"),
        F.when(is_endpoint, F.col("total_data_usage")).otherwise(F.col("fstotalu")).alias("bytes"),
    )
    res_workload = None
    for name, kind in FOOTPRINT_RESOURCE_KINDS:
        cond = F.col("kind") == F.lit(kind)
        res_workload = F.when(cond, F.lit(name)) if res_workload is None else res_workload.when(cond, F.lit(name))
    res = resources.filter(F.col("kind").isin([k for _, k in FOOTPRINT_RESOURCE_KINDS]) & F.col("customerid").isNotNull()).select(
        "shard", "customerid", res_workload.alias("workload"), F.col("fstotalu").alias("bytes")
    )
    conv = stats.filter(F.col("kind") == F.lit("conversation")).select(
        "shard", "customerid", F.lit("team_conversations").alias("workload"), F.col("fstotalu").alias("bytes")
    )
    return (
        dev.unionByName(res)
        .unionByName(conv)
        .filter(F.col("workload").isNotNull() & F.col("customerid").isNotNull())
        .groupBy("shard", "customerid", "workload")
        .agg(F.count(F.lit(1)).alias("objects"), F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"))
    )


def tenant_workload_footprint(devices: DataFrame, resources: DataFrame, stats: DataFrame) -> DataFrame:
    """Per tenant and workload: objects and backed-up GiB, the basis for sharing storage cost."""
    return tenant_workload_bytes(devices, resources, stats).select(
        "shard", "customerid", "workload", "objects", gib(F.col("bytes")).alias("storage_gib")
    )


def top_tenants_by_storage(devices: DataFrame, resources: DataFrame, stats: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` tenants per shard by backed-up bytes across all workloads.

    ``row_number() <= top`` lets Spark keep a partial top-``top`` per task
    before the shuffle, so a shard's final ranking sees at most ``top`` rows
    per task instead of every tenant of the shard.
    """
    from pyspark.sql import Window

    per_tenant = (
        tenant_workload_bytes(devices, resources, stats)
        .groupBy("shard", "customerid")
        .agg(F.sum("bytes").alias("bytes"), F.count_if(F.col("objects") >= 1).alias("workloads"))
    )
    order = Window.partitionBy("shard").orderBy(F.col("bytes").desc(), F.col("customerid").asc())
    return (
        per_tenant.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= top)
        .select("shard", F.col("rank").cast("int"), "customerid", gib(F.col("bytes")).alias("storage_gib"), "workloads")
    )

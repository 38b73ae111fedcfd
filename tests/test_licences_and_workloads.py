"""Licence and workload metrics on small hand-built tables."""

from __future__ import annotations

import pytest

from meterbook.operators import licensing
from meterbook.operators import workloads as wl
from tables import T, table

GIB = 1073741824


def by(rows, *keys):
    """Rows indexed by their key columns (a bare value for one key)."""
    if len(keys) == 1:
        return {r[keys[0]]: r for r in rows}
    return {tuple(r[k] for k in keys): r for r in rows}


def test_expiry_boundary_counts_only_later_expiry(spark):
    tenants = table(spark, "tenant", [{"id": i, "shard": "us0"} for i in (1, 2, 3)])
    lic = table(spark, "tenant_license", [
        {"id": 1, "shard": "us0", "customerid": 1, "type": "Commercial", "m365_license_expiry": T - 1, "total_m365_users": 5},
        {"id": 2, "shard": "us0", "customerid": 2, "type": "Commercial", "m365_license_expiry": T, "total_m365_users": 5},
        {"id": 3, "shard": "us0", "customerid": 3, "type": "Commercial", "m365_license_expiry": T + 1, "total_m365_users": 5},
    ])
    out = by(wl.suite_tenants_and_seats(tenants, lic).collect(), "suite", "shard")
    assert out[("m365", "us0")]["tenants"] == 1
    assert out[("m365", "all")]["tenants"] == 1
    assert out[("google", "ap1")]["tenants"] == 0


def test_repeated_licence_rows_multiply_joined_counts_but_not_entitlement(spark):
    tenants = table(spark, "tenant", [{"id": 1, "shard": "us0"}])
    lic = table(spark, "tenant_license", [
        {"id": k, "shard": "us0", "customerid": 1, "type": "Commercial", "m365_license_expiry": T + 100, "total_m365_users": 10}
        for k in (1, 2)
    ])
    res = table(spark, "cloud_resource", [{"id": 1, "shard": "us0", "kind": "site", "customerid": 1, "enabled": 1, "configured": 1, "fstotalu": GIB}])
    seats = by(wl.suite_tenants_and_seats(tenants, lic).collect(), "suite", "shard")
    assert seats[("m365", "us0")]["tenants"] == 2
    assert seats[("m365", "us0")]["licensed_users"] == 20
    sites = by(wl.resource_usage(res, lic).collect(), "workload", "shard")
    assert sites[("sharepoint", "us0")]["active_objects"] == 1
    assert sites[("sharepoint", "us0")]["storage_gib"] == pytest.approx(1.0)
    multi = licensing.multi_licence_tenants(tenants, lic).collect()
    assert [(r["suite"], r["licence_rows"], r["seats"]) for r in multi] == [("m365", 2, 20)]


def test_no_seats_still_counts_active_users(spark):
    tenants = table(spark, "tenant", [{"id": 1, "shard": "us0"}])
    lic = table(spark, "tenant_license", [{"id": 1, "shard": "us0", "customerid": 1, "type": "Commercial", "m365_license_expiry": T + 5, "total_m365_users": 0}])
    cons = table(spark, "app_consumption", [{"id": 1, "shard": "us0", "customerid": 1, "user_id": 1, "m365_license_state": 1}])
    assert by(wl.suite_tenants_and_seats(tenants, lic).collect(), "suite", "shard")[("m365", "us0")]["tenants"] == 0
    assert by(wl.suite_active_users(tenants, lic, cons).collect(), "suite", "shard")[("m365", "us0")]["active_users"] == 1


def test_ids_collide_across_shards_without_joining(spark):
    lic = table(spark, "tenant_license", [{"id": 1, "shard": "us0", "customerid": 1, "type": "Commercial", "m365_license_expiry": T + 5}])
    res = table(spark, "cloud_resource", [{"id": 1, "shard": "ap1", "kind": "site", "customerid": 1, "enabled": 1, "configured": 1, "fstotalu": GIB}])
    out = by(wl.resource_usage(res, lic).collect(), "workload", "shard")
    assert out[("sharepoint", "ap1")]["active_objects"] == 0
    assert out[("sharepoint", "all")]["active_objects"] == 0


def test_disabled_mailbox_counts_in_size_not_in_count(spark):
    tenants = table(spark, "tenant", [{"id": 1, "shard": "us0"}])
    lic = table(spark, "tenant_license", [{"id": 1, "shard": "us0", "customerid": 1, "type": "Commercial", "m365_license_expiry": T + 5}])
    users = table(spark, "app_user", [{"id": 7, "shard": "us0", "customerid": 1}])
    dev = table(spark, "device", [
        {"id": 1, "shard": "us0", "customerid": 1, "user_id": 7, "cplatform": "Office 365 Exchange Online", "device_disabled": 0, "cloudapp_backup_initiated": True, "fstotalu": GIB},
        {"id": 2, "shard": "us0", "customerid": 1, "user_id": 7, "cplatform": "Office 365 Exchange Online", "device_disabled": 1, "cloudapp_backup_initiated": True, "fstotalu": 2 * GIB},
        # a device whose user belongs to another tenant does not count
        {"id": 3, "shard": "us0", "customerid": 1, "user_id": 8, "cplatform": "Office 365 Exchange Online", "device_disabled": 0, "cloudapp_backup_initiated": True, "fstotalu": GIB},
    ])
    out = by(wl.cloud_app_usage(tenants, lic, users, dev).collect(), "app", "shard")
    assert out[("exchange", "us0")]["active_objects"] == 1
    assert out[("exchange", "us0")]["storage_gib"] == pytest.approx(3.0)
    assert out[("gmail", "all")]["active_objects"] == 0


def test_team_fan_out_and_per_team_variant(spark):
    lic = table(spark, "tenant_license", [{"id": 1, "shard": "us0", "customerid": 1, "m365_license_expiry": T + 5}])
    res = table(spark, "cloud_resource", [
        {"id": 1, "shard": "us0", "kind": "team", "customerid": 1, "enabled": 1, "configured": 1, "fstotalu": GIB},
        {"id": 2, "shard": "us0", "kind": "team", "customerid": 1, "enabled": 1, "configured": 1, "fstotalu": GIB},
    ])
    stats = table(spark, "resource_stat", [
        {"id": k, "shard": "us0", "kind": "conversation", "teamid": 1, "customerid": 1, "fstotalu": GIB} for k in (1, 2)
    ])
    fan = by(wl.teams_usage(res, stats, lic).collect(), "shard")["us0"]
    assert (fan["active_objects"], fan["storage_gib"]) == (2, pytest.approx(4.0))
    once = by(wl.teams_usage_per_team(res, stats, lic).collect(), "shard")["us0"]
    assert (once["active_objects"], once["storage_gib"]) == (1, pytest.approx(3.0))


def test_device_owners_count_users_not_devices(spark):
    lic = table(spark, "tenant_license", [{"id": 1, "shard": "us0", "customerid": 1, "timelimit": T + 5, "total_device_users": -1}])
    users = table(spark, "app_user", [
        {"id": 1, "shard": "us0", "customerid": 1, "user_disabled": 0},
        {"id": 2, "shard": "us0", "customerid": 1, "user_disabled": 1},
    ])
    dev = table(spark, "device", [{"id": k, "shard": "us0", "customerid": 1, "user_id": 1, "cplatform": "win32"} for k in (1, 2, 3)]
                + [{"id": 4, "shard": "us0", "customerid": 1, "user_id": 2, "cplatform": "darwin"}])
    active = by(wl.endpoint_active_users(users, lic, dev).collect(), "shard")
    owners = by(wl.endpoint_device_owners(users, lic, dev).collect(), "shard")
    assert active["us0"]["users"] == 1
    assert owners["us0"]["users"] == 2
    assert owners["all"]["users"] == 2


def test_empty_stats_kind_adds_zero_without_voiding_others(spark):
    stats = table(spark, "resource_stat", [
        {"id": 1, "shard": "us0", "kind": "group_metadata", "fstotalu": GIB},
        {"id": 2, "shard": "us0", "kind": "gmb", "fstotalu": 2 * GIB},
        {"id": 3, "shard": "us0", "kind": "planner", "fstotalu": None},
    ])
    out = by(wl.group_storage(stats).collect(), "shard")
    assert out["us0"]["storage_gib"] == pytest.approx(3.0)
    assert out["ap1"]["storage_gib"] == 0.0


def test_approx_users_within_tolerance(spark, sf001):
    from meterbook import jobs

    exact = {(r["shard"], r["customerid"]): r["active_users"] for r in jobs.tenant_endpoint_usage(spark, sf001).collect() if r["active_users"] > 0}
    approx = {(r["shard"], r["customerid"]): r["users_estimate"] for r in jobs.approx_endpoint_users(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_shard_rows_add_up_and_owners_bound_active_users(spark, sf001):
    from meterbook import jobs

    for name, cols in [("cloud_app_usage", ["active_objects", "storage_gib"]), ("resource_usage", ["active_objects", "storage_gib"])]:
        rows = jobs.__dict__[name](spark, sf001).collect()
        key = rows[0].__fields__[0]
        for k in {r[key] for r in rows}:
            per = {r["shard"]: r for r in rows if r[key] == k}
            for c in cols:
                assert per["all"][c] == pytest.approx(per["us0"][c] + per["ap1"][c])
    active = by(jobs.endpoint_active_users(spark, sf001).collect(), "shard")
    owners = by(jobs.endpoint_device_owners(spark, sf001).collect(), "shard")
    for s in ("us0", "ap1", "all"):
        assert active[s]["users"] <= owners[s]["users"]
    per_team = by(jobs.teams_usage_per_team(spark, sf001).collect(), "shard")
    fan = by(jobs.teams_usage(spark, sf001).collect(), "shard")
    for s in ("us0", "ap1", "all"):
        assert per_team[s]["active_objects"] <= fan[s]["active_objects"]
        assert per_team[s]["storage_gib"] <= fan[s]["storage_gib"] + 1e-9
    tenants = jobs.tenant_cloud_app_usage(spark, sf001).collect()
    totals = by(jobs.cloud_app_usage(spark, sf001).collect(), "app", "shard")
    for (app, shard), r in totals.items():
        if shard == "all":
            continue
        assert sum(t["active_objects"] for t in tenants if t["app"] == app and t["shard"] == shard) == r["active_objects"]


def test_storage_cost_shares_add_up_to_the_month_cost(spark, sf001):
    from meterbook import jobs
    from meterbook.operators import billing
    from meterbook.sources.tables import read_table

    rows = jobs.tenant_storage_cost_share(spark, sf001).collect()
    s3 = [r["s3_cost"] for r in billing.public_cost(read_table(spark, sf001, "billing_line_item")).collect() if str(r["period"]) == "2025-06-01"][0]
    assert sum(r["share"] for r in rows) == pytest.approx(1.0)
    assert float(sum(r["allocated_s3_cost"] for r in rows)) == pytest.approx(float(s3), abs=1e-6 * len(rows))
    footprint = jobs.tenant_workload_footprint(spark, sf001).collect()
    gib_by_tenant = {}
    for r in footprint:
        gib_by_tenant[(r["shard"], r["customerid"])] = gib_by_tenant.get((r["shard"], r["customerid"]), 0.0) + r["storage_gib"]
    for r in rows:
        assert r["storage_gib"] == pytest.approx(gib_by_tenant[(r["shard"], r["customerid"])])


def test_tenant_resource_rows_add_up_to_the_shard_figures(spark, sf001):
    from meterbook import jobs

    tenants = jobs.tenant_resource_usage(spark, sf001).collect()
    for r in jobs.resource_usage(spark, sf001).collect():
        if r["shard"] == "all":
            continue
        mine = [t for t in tenants if t["workload"] == r["workload"] and t["shard"] == r["shard"]]
        assert sum(t["active_objects"] for t in mine) == r["active_objects"]
        assert sum(t["storage_gib"] for t in mine) == pytest.approx(r["storage_gib"])


def test_approximate_users_are_close_for_many_small_tenants(spark):
    from pyspark.sql import functions as F

    from meterbook.operators.workloads import approx_endpoint_users

    rows = spark.range(3000 * 15).select(F.lit("us0").alias("shard"), "id", (F.col("id") % 3000).alias("customerid"))
    users = rows.withColumn("user_disabled", F.lit(0))
    licences = spark.range(3000).select(F.lit("us0").alias("shard"), F.col("id").alias("customerid"), F.lit("Commercial").alias("type"), F.lit(4102444800).cast("long").alias("timelimit"), F.lit(20).cast("long").alias("total_device_users"))
    devices = rows.select("shard", "customerid", F.col("id").alias("user_id"), F.lit("win32").alias("cplatform"), F.lit(0).alias("device_disabled"), F.lit(False).alias("cloudapp_backup_initiated"), F.lit(1).cast("long").alias("fstotalu"), F.lit(1).cast("long").alias("total_data_usage"))
    found = approx_endpoint_users(users, licences, devices)
    assert found.count() == 3000 and found.where("abs(users_estimate - 15) > 0.05 * 15").isEmpty()

"""What tenants bought beside what they report, use and store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.config import CLOUD_APPS, DEFAULT_AS_OF, LIVE_STATES, SUITES
from meterbook.functions.columns import SUM_TYPE, gib, lit_date, sum_or_zero
from meterbook.operators.licensing import endpoint_valid, is_commercial, suite_valid, with_existing_tenant
from meterbook.operators.usage import ingest
from meterbook.operators.workloads import endpoint_users, tenant_endpoint_usage, tenant_workload_bytes

TENANT = ["shard", "customerid"]


def customer_tenants(links: DataFrame) -> DataFrame:
    """The tenant that each report customer belongs to now: its latest link, unless that names none."""
    latest = links.groupBy("customer_id").agg(F.max_by(F.struct("shard", F.col("tenant_id").alias("customerid")), "linked_at").alias("tenant"))
    return latest.select("customer_id", "tenant.*").dropna(subset=TENANT)


def report_licence_reconciliation(
    rows: DataFrame, links: DataFrame, licences: DataFrame, users: DataFrame, devices: DataFrame, as_of: int = DEFAULT_AS_OF
) -> DataFrame:
    """Per tenant: the paid users of its newest usage report beside the endpoint seats of its live licences.

    One row for each tenant that has a report or a live licence row with seats.  The newest
    report is the latest one dated by ``as_of``, whatever its rows say; without one, the reported
    figures and the gap are null.  Report rows are added up per customer and date before
    they meet the links, so a customer's many rows are never joined one by one.
    """
    today = dt.datetime.fromtimestamp(as_of, dt.timezone.utc).date()
    paid = F.col("state").isin(list(LIVE_STATES)) & (F.col("kind") == "Paid")
    measures = {"reported_users": "licensed_users", "reported_active_users": "active_users"}
    dated = ingest(rows).filter(F.col("report_date") <= lit_date(today)).groupBy("customer_id", "report_date")
    per_customer = dated.agg(*[sum_or_zero(F.when(paid, F.col(source))).alias(name) for name, source in measures.items()])
    per_date = per_customer.join(customer_tenants(links), "customer_id").groupBy(*TENANT, "report_date").agg(*[F.sum(m).alias(m) for m in measures])
    newest = per_date.groupBy(*TENANT).agg(F.max_by(F.struct("report_date", *measures), "report_date").alias("report")).select(*TENANT, "report.*")
    live = licences.filter(endpoint_valid(as_of) & F.col("customerid").isNotNull())
    seats = live.groupBy(*TENANT).agg(F.sum("total_device_users").alias("seats"))
    owners = endpoint_users(users, licences, devices, as_of).groupBy(*TENANT, "id").count().groupBy(*TENANT).agg(F.count(F.lit(1)).alias("device_owners"))
    held = F.coalesce("seats", F.lit(0)).cast("bigint")
    return newest.join(seats, TENANT, "full_outer").join(owners, TENANT, "left").select(
        *TENANT, "report_date", *[F.col(m).cast(SUM_TYPE).alias(m) for m in measures],
        held.alias("seats"), F.coalesce("device_owners", F.lit(0)).cast("bigint").alias("device_owners"),
        (F.col("reported_users") - held).cast(SUM_TYPE).alias("seat_gap"),
    )


def tenant_seat_utilisation(
    tenants: DataFrame, licences: DataFrame, users: DataFrame, consumption: DataFrame, devices: DataFrame, as_of: int = DEFAULT_AS_OF
) -> DataFrame:
    """Per tenant and suite: seats bought, users that consume them, seats left over and the next expiry.

    ``unused_seats`` is negative when a tenant uses more than it bought.  A consuming user
    counts once, however many licence rows the tenant has.
    """
    suites = F.array(*[
        F.struct(F.lit(s.name).alias("suite"), F.col(s.seats).cast("bigint").alias("seats"), F.col(s.expiry).alias("expiry"), (suite_valid(s, as_of) & (F.col(s.seats) > 0)).alias("valid"))
        for s in SUITES
    ])
    bought = with_existing_tenant(licences.filter(is_commercial()), tenants).select(*TENANT, F.inline(suites)).filter("valid").drop("valid")
    endpoint = licences.filter(endpoint_valid(as_of)).select(*TENANT, F.lit("endpoint").alias("suite"), F.col("total_device_users").cast("bigint").alias("seats"), F.col("timelimit").alias("expiry"))
    seats = bought.unionByName(endpoint).groupBy("suite", *TENANT).agg(F.sum("seats").alias("seats"), F.min("expiry").alias("next_expiry"))
    states = F.array(*[F.struct(F.lit(s.name).alias("suite"), F.col(s.state).alias("state")) for s in SUITES])
    consuming = consumption.select(*TENANT, F.inline(states)).filter("state = 1").groupBy("suite", *TENANT).agg(F.count(F.lit(1)).alias("active_users"))
    protected = tenant_endpoint_usage(users, licences, devices, as_of).select(F.lit("endpoint").alias("suite"), *TENANT, "active_users")
    active = F.coalesce("active_users", F.lit(0)).cast("bigint")
    return seats.join(consuming.unionByName(protected), ["suite", *TENANT], "left").select(
        "suite", *TENANT, "seats", active.alias("active_users"), (F.col("seats") - active).alias("unused_seats"), "next_expiry"
    )


#: The licence expiry that covers each workload of the tenant footprint.
WORKLOAD_EXPIRY: dict[str, str] = {
    **dict.fromkeys(("exchange", "onedrive", "sharepoint", "teams", "team_conversations", "groups", "public_folders"), "m365_license_expiry"),
    **dict.fromkeys(("gmail", "gdrive", "shared_drives"), "google_license_expiry"),
    "endpoint": "timelimit",
}


def unlicensed_storage(licences: DataFrame, devices: DataFrame, resources: DataFrame, stats: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per tenant and workload: data that is still stored although no licence of the tenant covers it any more.

    ``last_expiry`` is the latest expiry that the tenant ever had for the workload, null if none.
    Tenants without a licence or tenant row count too.
    """
    expiries = {c: F.max(F.nullif(F.col(c), F.lit(0))).alias(c) for c in set(WORKLOAD_EXPIRY.values())}
    valid = {c: F.bool_or(endpoint_valid(as_of) if c == "timelimit" else F.col(c) > as_of).alias(f"{c}_valid") for c in expiries}
    held = licences.groupBy(*TENANT).agg(*expiries.values(), *valid.values())
    expiry, covered = F.lit(None).cast("bigint"), F.lit(None).cast("boolean")
    for column in expiries:
        mine = F.col("workload").isin([w for w, c in WORKLOAD_EXPIRY.items() if c == column])
        expiry, covered = F.when(mine, F.col(column)).otherwise(expiry), F.when(mine, F.col(f"{column}_valid")).otherwise(covered)
    stored = tenant_workload_bytes(devices, resources, stats).filter("bytes > 0")
    return stored.join(held, TENANT, "left").filter(~F.coalesce(covered, F.lit(False))).select(
        *TENANT, "workload", "objects", gib(F.col("bytes")).alias("storage_gib"), expiry.alias("last_expiry")
    )


def backup_coverage(tenants: DataFrame, licences: DataFrame, consumption: DataFrame, devices: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per tenant and suite: users that consume a paid seat, those with a running mailbox or drive backup, and those with neither.

    Devices are reduced to one row per user before they are joined, so a user with many
    backups counts once.
    """
    paid = F.array(*[F.struct(F.lit(s.name).alias("suite"), suite_valid(s, as_of).alias("valid")) for s in SUITES])
    licensed = with_existing_tenant(licences.filter(is_commercial()), tenants).select(*TENANT, F.inline(paid)).filter("valid")
    states = F.array(*[F.struct(F.lit(s.name).alias("suite"), F.col(s.state).alias("state")) for s in SUITES])
    user = ["suite", *TENANT, "user_id"]
    consuming = consumption.filter("user_id is not null").select(*TENANT, "user_id", F.inline(states)).filter("state = 1").select(*user).distinct()
    consuming = consuming.join(licensed, ["suite", *TENANT], "left_semi")
    suite, mail = F.lit(None).cast("string"), F.col("cplatform").isin([a.platform for a in CLOUD_APPS if a.name in ("exchange", "gmail")])
    for app in CLOUD_APPS:
        suite = F.when(F.col("cplatform") == app.platform, F.lit(app.suite.name)).otherwise(suite)
    running = devices.filter(F.col("cloudapp_backup_initiated") & (F.col("device_disabled") == 0) & F.col("cplatform").isin([a.platform for a in CLOUD_APPS]))
    backups = running.groupBy(suite.alias("suite"), *TENANT, "user_id").agg(F.bool_or(mail).alias("mail"), F.bool_or(~mail).alias("drive"))
    return consuming.join(backups, user, "left").groupBy("suite", *TENANT).agg(
        F.count(F.lit(1)).alias("consuming_users"), F.count_if("mail").alias("mail_users"), F.count_if("drive").alias("drive_users"),
        F.count_if(F.col("mail").isNull()).alias("unprotected_users"),
    )

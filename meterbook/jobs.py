"""Runnable jobs: each takes a session and a data folder and returns the result DataFrame.

A data folder holds one Parquet dataset per table (``<folder>/<table>.parquet``).
Jobs that publish (ledgers, scorecards, landed reports, the current billing
table) write under the session's shared checkpoint folder, in a sub-folder
keyed by the data folder, and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.config import DEFAULT_AS_OF, DEFAULT_PERIOD, DEFAULT_RUN_DATE, GOV_DEPLOYMENTS, PUBLIC_DEPLOYMENTS, SHARDS
from meterbook.operators import billing, history, licensing, mail, references, seats, usage
from meterbook.operators import workloads as wl
from meterbook.plans import explained, ledgers, scorecard
from meterbook.sources.sinks import materialize, path_exists, read_partitioned, rewrite_partitions, staged, work_root, write_partitions
from meterbook.sources.tables import SHARDED_TABLES, Tables, require_shards


def output_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a job publishes: ``<checkpoint dir>/meterbook/<data folder key>/<name>``."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/meterbook/{key}/{name}"


def _t(spark: SparkSession, data_dir: str) -> Tables:
    """The tables of one data folder, each read as one dataset."""
    return Tables(spark, data_dir)


def _sharded(spark: SparkSession, data_dir: str) -> Tables:
    """Tables whose sharded ones are read per shard source, so a shard missing from any of them fails the run."""
    tables = Tables(spark, data_dir, shard_sources={s: data_dir for s in SHARDS})
    require_shards({name: getattr(tables, name) for name in SHARDED_TABLES})
    return tables


# --- licences and tenants -------------------------------------------------------


def licensed_tenants(spark, data_dir, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Every valid licence row of an existing tenant, once per suite it is valid for."""
    t = _t(spark, data_dir)
    return licensing.licensed_tenants(t.tenant, t.tenant_license, as_of)


def entitled_customers(spark, data_dir, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Customer ids per shard and suite holding an unexpired licence of any type."""
    return licensing.entitled_customers(_t(spark, data_dir).tenant_license, as_of)


def multi_licence_tenants(spark, data_dir, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Tenants holding two or more valid licence rows for a suite (they multiply joined metrics)."""
    t = _t(spark, data_dir)
    return licensing.multi_licence_tenants(t.tenant, t.tenant_license, as_of)


def suite_tenants_and_seats(spark, data_dir, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per suite and shard: seated commercial licence rows of existing tenants and their seats."""
    t = _t(spark, data_dir)
    return wl.suite_tenants_and_seats(t.tenant, t.tenant_license, as_of)


def suite_active_users(spark, data_dir, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per suite and shard: consuming licence-consumption rows of commercially licensed tenants."""
    t = _t(spark, data_dir)
    return wl.suite_active_users(t.tenant, t.tenant_license, t.app_consumption, as_of)


def endpoint_tenants_and_seats(spark, data_dir, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per shard: live endpoint licence rows and their seats."""
    return wl.endpoint_tenants_and_seats(_t(spark, data_dir).tenant_license, as_of)


def endpoint_active_users(spark, data_dir, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per shard: distinct enabled users owning an endpoint device under a live endpoint licence."""
    t = _t(spark, data_dir)
    return wl.endpoint_active_users(t.app_user, t.tenant_license, t.device, as_of)


def endpoint_device_owners(spark, data_dir, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per shard: distinct users, enabled or not, owning an endpoint device under a live licence."""
    t = _t(spark, data_dir)
    return wl.endpoint_device_owners(t.app_user, t.tenant_license, t.device, as_of)


def endpoint_storage(spark, data_dir, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per shard: GiB of enabled users' endpoint devices, once per live licence row of the device's tenant."""
    t = _t(spark, data_dir)
    return wl.endpoint_storage(t.app_user, t.tenant_license, t.device, as_of)


def tenant_endpoint_usage(spark, data_dir, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per tenant: endpoint users, device owners and endpoint GiB."""
    t = _t(spark, data_dir)
    return wl.tenant_endpoint_usage(t.app_user, t.tenant_license, t.device, as_of)


def approx_endpoint_users(spark, data_dir, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per tenant: approximate distinct enabled endpoint users (fixed-size sketch per tenant)."""
    t = _t(spark, data_dir)
    return wl.approx_endpoint_users(t.app_user, t.tenant_license, t.device, as_of)


def shard_reference_audit(spark, data_dir) -> DataFrame:
    """Per reference between the sharded tables and shard: rows that point nowhere or into another tenant."""
    t = _t(spark, data_dir)
    return references.shard_reference_audit({name: getattr(t, name) for name in SHARDED_TABLES})


def report_licence_reconciliation(spark, data_dir, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per tenant: licensed users of its newest usage report beside the endpoint seats it holds."""
    t = _t(spark, data_dir)
    return seats.report_licence_reconciliation(t.usage_report_row, t.report_customer, t.tenant_license, t.app_user, t.device, as_of)


def tenant_seat_utilisation(spark, data_dir, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per tenant and suite: seats bought, users consuming them and the next expiry."""
    t = _t(spark, data_dir)
    return seats.tenant_seat_utilisation(t.tenant, t.tenant_license, t.app_user, t.app_consumption, t.device, as_of)


def unlicensed_storage(spark, data_dir, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per tenant and workload: backed-up data that no valid licence covers."""
    t = _t(spark, data_dir)
    return seats.unlicensed_storage(t.tenant_license, t.device, t.cloud_resource, t.resource_stat, as_of)


def backup_coverage(spark, data_dir, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per tenant and suite: users with a paid seat, and those without any running backup."""
    t = _t(spark, data_dir)
    return seats.backup_coverage(t.tenant, t.tenant_license, t.app_consumption, t.device, as_of)


# --- workloads -------------------------------------------------------------------


def cloud_app_usage(spark, data_dir, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per cloud app and shard: enabled backed-up accounts of commercially licensed tenants and their GiB."""
    t = _t(spark, data_dir)
    return wl.cloud_app_usage(t.tenant, t.tenant_license, t.app_user, t.device, as_of)


def tenant_cloud_app_usage(spark, data_dir, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per tenant and cloud app: the accounts and GiB behind the cloud app totals."""
    t = _t(spark, data_dir)
    return wl.tenant_cloud_app_usage(t.tenant, t.tenant_license, t.app_user, t.device, as_of)


def resource_usage(spark, data_dir, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per resource workload and shard: configured entitled sites, folders and drives, and their GiB."""
    t = _t(spark, data_dir)
    return wl.resource_usage(t.cloud_resource, t.tenant_license, as_of)


def teams_usage(spark, data_dir, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per shard: configured (team, stat row) pairs of entitled enabled teams and their GiB."""
    t = _t(spark, data_dir)
    return wl.teams_usage(t.cloud_resource, t.resource_stat, t.tenant_license, as_of)


def teams_usage_per_team(spark, data_dir, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Teams usage counting each joined team once."""
    t = _t(spark, data_dir)
    return wl.teams_usage_per_team(t.cloud_resource, t.resource_stat, t.tenant_license, as_of)


def group_count(spark, data_dir) -> DataFrame:
    """Per shard: configured Microsoft 365 groups."""
    return wl.group_count(_t(spark, data_dir).cloud_resource)


def group_storage(spark, data_dir) -> DataFrame:
    """Per shard: GiB of group metadata, planner and gmb statistics."""
    return wl.group_storage(_t(spark, data_dir).resource_stat)


def enabled_device_totals(spark, data_dir) -> DataFrame:
    """Per shard: all enabled devices and their GiB, with no licence or platform test."""
    return wl.enabled_device_totals(_t(spark, data_dir).device)


def resource_totals(spark, data_dir) -> DataFrame:
    """Per resource kind and shard: configured count and GiB of all rows, unfiltered."""
    return wl.resource_totals(_t(spark, data_dir).cloud_resource)


def unjoined_totals(spark, data_dir, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per shard: figures of joins without predicates, as products of per-shard aggregates."""
    t = _t(spark, data_dir)
    return wl.unjoined_totals(t.tenant, t.tenant_license, t.app_user, t.app_consumption, t.device, as_of)


def platform_device_summary(spark, data_dir) -> DataFrame:
    """Per shard and platform: devices, enabled, backed-up and GiB in one pass."""
    return wl.platform_device_summary(_t(spark, data_dir).device)


def tenant_workload_footprint(spark, data_dir) -> DataFrame:
    """Per tenant and workload: objects and backed-up GiB."""
    t = _t(spark, data_dir)
    return wl.tenant_workload_footprint(t.device, t.cloud_resource, t.resource_stat)


def top_tenants_by_storage(spark, data_dir, top: int = 100) -> DataFrame:
    """The largest tenants of each shard by backed-up storage."""
    t = _t(spark, data_dir)
    return wl.top_tenants_by_storage(t.device, t.cloud_resource, t.resource_stat, top)


def _scorecard_tables(t: Tables):
    """The seven sharded tables in the order the scorecard takes them."""
    return (t.tenant, t.tenant_license, t.app_user, t.app_consumption, t.device, t.cloud_resource, t.resource_stat)


SCORECARD_SCHEMA = (
    "workload string, suite string, tenants bigint, licensed_users bigint, active_users bigint, "
    "active_objects bigint, storage_gib double, period date"
)


def monthly_workload_scorecard(spark, data_dir, as_of: int = DEFAULT_AS_OF, period: dt.date = DEFAULT_PERIOD) -> DataFrame:
    """Compute the scorecard from every shard source and publish it as the month's partition."""
    t = _sharded(spark, data_dir)
    path = output_dir(spark, data_dir, "workload_scorecard")
    with staged(spark, wl.device_user_rollup(t.device), path) as rollup:
        card = scorecard.monthly_workload_scorecard(*_scorecard_tables(t), as_of=as_of, period=period, device_rollup=rollup)
        write_partitions(card.coalesce(1), path, ["period"])
    return (
        read_partitioned(spark, path, SCORECARD_SCHEMA)
        .filter(F.col("period") == F.lit(period))
        .select(*scorecard.SCORECARD_COLUMNS)
    )


def workload_scorecard_by_shard(spark, data_dir, as_of: int = DEFAULT_AS_OF, period: dt.date = DEFAULT_PERIOD) -> DataFrame:
    """The scorecard's per-shard partials; the device rollup is checkpointed once and shared."""
    t = _sharded(spark, data_dir)
    rollup = materialize(wl.device_user_rollup(t.device))
    return scorecard.workload_scorecard_by_shard(*_scorecard_tables(t), as_of=as_of, period=period, device_rollup=rollup)


def scorecard_snapshot(spark, data_dir, as_of: int = DEFAULT_AS_OF, period: dt.date = DEFAULT_PERIOD) -> DataFrame:
    """Overlay the month's computed scorecard on the previous month and write it into the history."""
    t = _sharded(spark, data_dir)
    path = output_dir(spark, data_dir, "report_history")
    with staged(spark, wl.device_user_rollup(t.device), path) as rollup:
        card = scorecard.monthly_workload_scorecard(*_scorecard_tables(t), as_of=as_of, period=period, device_rollup=rollup)
        snap = scorecard.scorecard_snapshot(t.report_history, card, period)
        write_partitions(snap.coalesce(1), path, ["report", "period"])
    return (
        read_partitioned(spark, path, "entity string, metric string, value decimal(28,6), report string, period date")
        .filter((F.col("report") == F.lit("workload_scorecard")) & (F.col("period") == F.lit(period)))
        .select("report", "period", "entity", "metric", "value")
    )


def rewrite_scorecard(spark, data_dir, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """The simpler scorecard variant: unfiltered totals and unjoined products in their sheet cells."""
    t = _t(spark, data_dir)
    return scorecard.rewrite_scorecard(t.tenant, t.tenant_license, t.app_user, t.app_consumption, t.device, t.cloud_resource, as_of)


# --- billing ---------------------------------------------------------------------


def standard_storage_usage(spark, data_dir) -> DataFrame:
    """Monthly standard and infrequent-access S3 usage of the storage accounts by service tag."""
    return billing.standard_storage_usage(_t(spark, data_dir).billing_line_item)


def archive_storage_usage(spark, data_dir) -> DataFrame:
    """Monthly Glacier Instant Retrieval usage of the storage accounts by service tag."""
    return billing.archive_storage_usage(_t(spark, data_dir).billing_line_item)


def archive_storage_last_group(spark, data_dir) -> DataFrame:
    """Per month, the archive usage group with the greatest tag value, with count and sum."""
    return billing.last_group(billing.archive_storage_usage(_t(spark, data_dir).billing_line_item))


def public_cost(spark, data_dir) -> DataFrame:
    """Monthly public deployment cost: total without enterprise support, plus S3, DynamoDB and EC2."""
    return billing.public_cost(_t(spark, data_dir).billing_line_item)


def gov_cost(spark, data_dir) -> DataFrame:
    """Monthly government deployment cost: total with support, plus S3, DynamoDB, EC2 and RDS."""
    return billing.gov_cost(_t(spark, data_dir).billing_line_item)


def account_cost(spark, data_dir) -> DataFrame:
    """Monthly cost per reported account in any region: total plus DynamoDB, EC2, RDS and S3."""
    return billing.account_cost(_t(spark, data_dir).billing_line_item)


def monthly_service_cost(spark, data_dir) -> DataFrame:
    """Monthly cost, usage and lines per account, region and service over current lines."""
    return billing.monthly_service_cost(_t(spark, data_dir).billing_line_item)


def monthly_tag_cost(spark, data_dir) -> DataFrame:
    """Monthly cost, usage and lines per account and service tag value."""
    return billing.monthly_tag_cost(_t(spark, data_dir).billing_line_item)


def billing_restatement_audit(spark, data_dir) -> DataFrame:
    """Per usage month: restated, re-delivered and late lines and the cost restatements moved."""
    return billing.restatement_audit(_t(spark, data_dir).billing_line_item)


# --- usage reports ---------------------------------------------------------------


def usage_report_ingest(spark, data_dir) -> DataFrame:
    """Typed usage-report rows: scope flags, report date and decimal measures."""
    return usage.ingest(_t(spark, data_dir).usage_report_row)


def report_summary(spark, data_dir) -> DataFrame:
    """Per report file: live Eval and Paid counts and the Paid measure sums."""
    return usage.report_summary(_t(spark, data_dir).usage_report_row)


def usage_totals_public(spark, data_dir) -> DataFrame:
    """Per report date: summaries of the public deployment's files added."""
    return usage.usage_totals(usage.report_summary(_t(spark, data_dir).usage_report_row), PUBLIC_DEPLOYMENTS)


def usage_totals_gov(spark, data_dir) -> DataFrame:
    """Per report date: summaries of the government deployment's files added."""
    return usage.usage_totals(usage.report_summary(_t(spark, data_dir).usage_report_row), GOV_DEPLOYMENTS)


def usage_report_validation(spark, data_dir) -> DataFrame:
    """Per report file and measure: numeric, blank and junk values."""
    return usage.validation(_t(spark, data_dir).usage_report_row)


def period_usage_files(spark, data_dir) -> DataFrame:
    """Per deployment and month: the report files dated nearest the next month's start."""
    return usage.period_usage_files(_t(spark, data_dir).usage_report_row)


# --- report history --------------------------------------------------------------


def report_history_current(spark, data_dir) -> DataFrame:
    """The latest correction of every published report cell."""
    return history.current_cells(_t(spark, data_dir).report_history)


def carry_forward(spark, data_dir, end: dt.date = DEFAULT_PERIOD) -> DataFrame:
    """Every report series for every month, gaps filled from the latest earlier value."""
    return history.carry_forward(_t(spark, data_dir).report_history, end)


def latest_period(spark, data_dir) -> DataFrame:
    """Per report: the last filled period, its completeness and the next period."""
    return history.latest_period(_t(spark, data_dir).report_history)


# --- ledgers and matrices --------------------------------------------------------

PUBLIC_LEDGER_SCHEMA = (
    "label string, licensed_users decimal(38,6), active_users decimal(38,6), storage_used_gb decimal(38,6), "
    "s3_usage_gb decimal(38,6), standard_storage_usage decimal(38,6), archive_storage_usage decimal(38,6), "
    "total_cost decimal(38,6), s3_cost decimal(38,6), dynamodb_cost decimal(38,6), ec2_cost decimal(38,6), "
    "allocated_support_cost decimal(38,6), allocated_ops_cost decimal(38,6), eval_count bigint, paid_count bigint, "
    "period date"
)
GOV_LEDGER_SCHEMA = (
    "month_end date, run_date date, licensed_users decimal(38,6), active_users decimal(38,6), "
    "storage_used_gb decimal(38,6), s3_usage_gb decimal(38,6), total_cost decimal(38,6), s3_cost decimal(38,6), "
    "dynamodb_cost decimal(38,6), ec2_cost decimal(38,6), eval_count bigint, paid_count bigint, "
    "allocated_support_cost decimal(38,6), period date"
)


def _publish(spark, df: DataFrame, path: str, partition_by: list[str], schema: str, columns: list[str], where) -> DataFrame:
    """Write ``df`` as partitions a rerun replaces and return the written rows, read back."""
    write_partitions(df.coalesce(1), path, partition_by)
    return read_partitioned(spark, path, schema).filter(where).select(*columns)


def public_ledger(spark, data_dir, period: dt.date = DEFAULT_PERIOD) -> DataFrame:
    """Publish the month's public ledger row (usage, S3 usage, public costs, carried figures) as its period partition."""
    t = _t(spark, data_dir)
    row = ledgers.public_ledger(t.usage_report_row, t.billing_line_item, t.report_history, period)
    return _publish(spark, row, output_dir(spark, data_dir, "public_ledger"), ["period"], PUBLIC_LEDGER_SCHEMA, row.columns, F.col("period") == F.lit(period))


def gov_ledger(spark, data_dir, period: dt.date = DEFAULT_PERIOD, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Publish the month's government ledger row (gov usage, costs without RDS, carried support share)."""
    t = _t(spark, data_dir)
    row = ledgers.gov_ledger(t.usage_report_row, t.billing_line_item, t.report_history, period, run_date)
    return _publish(spark, row, output_dir(spark, data_dir, "gov_ledger"), ["period"], GOV_LEDGER_SCHEMA, row.columns, F.col("period") == F.lit(period))


def _publish_matrix(spark, data_dir: str, name: str, long: DataFrame, schema: str, row_keys: list[str], period: dt.date) -> DataFrame:
    """Publish a cost matrix through ``period`` and return its long form: the history as it is now, and the new month.

    In the published table the month itself is replaced; earlier months are written
    only if they are not stored yet, so a later correction of the history does not
    change a published column.  Beside the long form, ``<name>_wide`` holds one column
    per month-end, oldest first, in a partition for each last month.
    """
    path = output_dir(spark, data_dir, name)
    with staged(spark, long, path) as cells:
        # A calendar's worth of months.
        months = sorted(r["period"] for r in cells.select("period").distinct().collect())
        stored = read_partitioned(spark, path, schema).select("period").distinct().collect() if path_exists(spark, path) else []
        kept = {r["period"] for r in stored} - {period}
        write_partitions(cells.filter(F.col("period").isin([m for m in months if m not in kept])), path, ["period"])
    published = read_partitioned(spark, path, schema).select(*long.columns)
    wide = ledgers.matrix_wide(published.filter(F.col("period").isin(months)), row_keys, months).withColumn("through", F.lit(period))
    write_partitions(wide, f"{path}_wide", ["through"])
    return long.filter(F.col("period") < F.lit(period)).unionByName(published.filter(F.col("period") == F.lit(period)))


def gov_cost_matrix(spark, data_dir, period: dt.date = DEFAULT_PERIOD) -> DataFrame:
    """Extend the government cost matrix by the month's column and publish it."""
    t = _t(spark, data_dir)
    long = ledgers.gov_cost_matrix(t.usage_report_row, t.billing_line_item, t.report_history, period)
    schema = "metric string, month_end date, label string, value decimal(38,6), period date"
    return _publish_matrix(spark, data_dir, "gov_cost_matrix", long, schema, ["metric"], period)


def account_cost_matrix(spark, data_dir, period: dt.date = DEFAULT_PERIOD) -> DataFrame:
    """Extend the per-account cost matrix by the month's block and publish it."""
    t = _t(spark, data_dir)
    long = ledgers.account_cost_matrix(t.billing_line_item, t.report_history, period)
    schema = "linked_account string, metric string, month_end date, value decimal(38,6), period date"
    return _publish_matrix(spark, data_dir, "account_cost_matrix", long, schema, ["linked_account", "metric"], period)


def catch_up_close(spark, data_dir, end: dt.date = DEFAULT_PERIOD, published: str | None = None) -> DataFrame:
    """Close every month that the ledgers and cost matrices still miss, and return the new cells.

    ``published`` is the table of closed months that the run continues; a run on top of
    a finished one closes nothing.  Without it, closing starts anew from the report history.
    """
    from meterbook.plans.catch_up import catch_up_close as close

    t = _t(spark, data_dir)
    path = published or f"{output_dir(spark, data_dir, 'catch_up_close')}/{uuid.uuid4().hex}/closed"
    return close(spark, t.usage_report_row, t.billing_line_item, t.report_history, path, end)


def published_billing_true_up(spark, data_dir) -> DataFrame:
    """Every published billing figure beside what current billing lines give for its month."""
    from meterbook.plans.true_up import published_billing_true_up as true_up

    t = _t(spark, data_dir)
    return true_up(t.billing_line_item, t.report_history)


def align_period_metrics(spark, data_dir) -> DataFrame:
    """Per month: usage totals beside storage usage and total costs."""
    t = _t(spark, data_dir)
    return ledgers.align_period_metrics(t.usage_report_row, t.billing_line_item)


def workload_unit_cost(spark, data_dir, as_of: int = DEFAULT_AS_OF, period: dt.date = DEFAULT_PERIOD) -> DataFrame:
    """Per workload and month: cost per active object and per licensed user."""
    t = _t(spark, data_dir)
    return explained.workload_unit_cost(monthly_workload_scorecard(spark, data_dir, as_of, period), t.report_history, t.billing_line_item)


def cost_change_drivers(spark, data_dir) -> DataFrame:
    """Per scope, month and service: what changed the cost since the month before."""
    return explained.cost_change_drivers(_t(spark, data_dir).billing_line_item)


def licensed_user_bridge(spark, data_dir) -> DataFrame:
    """Per deployment and month: paid licensed users won, converted, grown, shrunk and lost."""
    return explained.licensed_user_bridge(_t(spark, data_dir).usage_report_row)


def close_readiness(spark, data_dir) -> DataFrame:
    """Per month: whether its mailed reports and every day of billing are there."""
    t = _t(spark, data_dir)
    return explained.close_readiness(land_usage_reports(spark, data_dir), t.billing_line_item, t.report_history)


# --- mail ------------------------------------------------------------------------


def mail_report_candidates(spark, data_dir) -> DataFrame:
    """Report mails near each month start, with deployment and subject date."""
    return mail.report_candidates(_t(spark, data_dir).mail_message)


def nearest_report(spark, data_dir) -> DataFrame:
    """Per deployment and month start: the report mail whose subject date is nearest."""
    return mail.nearest_report(_t(spark, data_dir).mail_message)


def mail_attachments(spark, data_dir) -> DataFrame:
    """Every named attachment of the mailbox with its decoded content."""
    t = _t(spark, data_dir)
    return mail.mail_attachments(t.mail_message, t.attachment_blob)


LANDED_SCHEMA = (
    "anchor date, period date, message_id string, file_name string, content binary, landed boolean, "
    "deployment string, report_date date"
)
LANDED_COLUMNS = ["deployment", "anchor", "period", "message_id", "report_date", "file_name", "content"]


def land_usage_reports(spark, data_dir) -> DataFrame:
    """Land the chosen report of every deployment and month under (deployment, report_date).

    A rerun rewrites the same partitions.  A stored partition for which the
    mailbox no longer selects any report is overwritten by a placeholder row,
    so exactly the reports selected now count as landed.
    """
    t = _t(spark, data_dir)
    landed = mail.land_reports(t.mail_message, t.attachment_blob).withColumn("landed", F.lit(True))
    path = output_dir(spark, data_dir, "landed_reports")
    out = landed
    if path_exists(spark, path):
        partition = ["deployment", "report_date"]
        stored = read_partitioned(spark, path, LANDED_SCHEMA).filter("landed").select(*partition).distinct()
        replaced = stored.join(landed.select(*partition), partition, "left_anti")
        placeholders = replaced.select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in landed.schema.fields if f.name not in ("deployment", "report_date", "landed")],
            F.lit(False).alias("landed"),
            "deployment",
            "report_date",
        )
        out = landed.unionByName(placeholders)
    rewrite_partitions(spark, out.select(*[c.split(" ")[0] for c in LANDED_SCHEMA.split(", ")]), path, ["deployment", "report_date"])
    return read_partitioned(spark, path, LANDED_SCHEMA).filter("landed").select(*LANDED_COLUMNS)


def parse_landed_reports(spark, data_dir) -> DataFrame:
    """Rows of the landed report CSVs, fields mapped by header name."""
    return mail.parse_reports(land_usage_reports(spark, data_dir))


def monthly_usage_from_mail(spark, data_dir) -> DataFrame:
    """Per month and scope: usage totals from the reports landed from the mailbox."""
    from meterbook.plans.close import usage_from_landed

    return usage_from_landed(land_usage_reports(spark, data_dir))


def monthly_cogs_close(spark, data_dir, period: dt.date = DEFAULT_PERIOD, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Run the whole close for one period and write its cells into the published report history."""
    from meterbook.plans.close import monthly_cogs_close as close

    t = _t(spark, data_dir)
    landed = land_usage_reports(spark, data_dir)
    path = output_dir(spark, data_dir, "report_history")
    # Add billing up once; every report region reads the month's figures from the staged copy.
    month = ledgers.report_figures(billing.month_lines(t.billing_line_item, [period]))
    with staged(spark, month, path) as figures:
        cells = close(t.mail_message, t.attachment_blob, t.billing_line_item, t.report_history, period, run_date, landed, figures)
        write_partitions(cells.repartition("report"), path, ["report", "period"])
    reports = ["public_ledger", "gov_ledger", "gov_cost_matrix", "account_cost_matrix"]
    return (
        read_partitioned(spark, path, "entity string, metric string, value decimal(28,6), report string, period date")
        .filter(F.col("report").isin(reports) & (F.col("period") == F.lit(period)))
        .select("report", "period", "entity", "metric", "value")
    )


def tenant_storage_cost_share(spark, data_dir, period: dt.date = DEFAULT_PERIOD) -> DataFrame:
    """The month's public S3 cost shared among tenants in proportion to their backed-up bytes."""
    from meterbook.plans.allocation import tenant_storage_cost_share as share

    t = _t(spark, data_dir)
    return share(t.device, t.cloud_resource, t.resource_stat, t.billing_line_item, period)


def scorecard_trend(spark, data_dir) -> DataFrame:
    """Month-over-month change of each published scorecard cell."""
    return history.scorecard_trend(_t(spark, data_dir).report_history)


def billing_late_cost(spark, data_dir) -> DataFrame:
    """Per usage month and account, the cost of lines that arrived after the month was closed."""
    return billing.late_cost(_t(spark, data_dir).billing_line_item)


def tenant_resource_usage(spark, data_dir, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per tenant and resource workload: the sites, folders and drives behind the resource totals."""
    t = _t(spark, data_dir)
    return wl.tenant_resource_usage(t.cloud_resource, t.tenant_license, as_of)

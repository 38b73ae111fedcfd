"""Settings shared by the operators: shards, suites, workloads and billing scopes.

Everything that differs between two metrics of the same shape (which licence
column, which platform, which billing account) lives here as data, so the
operators stay generic and a deployment can pass its own settings.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Shards whose figures are published; the merged figure is reported as ALL.
SHARDS: tuple[str, ...] = ("us0", "ap1")
ALL = "all"

# Bytes in one GiB; sizes are summed in bytes and divided once.
GIB = 1073741824

# Default "now" of a licence run: 2025-07-01 00:00:00 UTC as epoch seconds.
DEFAULT_AS_OF = 1751328000
# Default month a report run publishes (the month before DEFAULT_AS_OF).
DEFAULT_PERIOD = dt.date(2025, 6, 1)
DEFAULT_RUN_DATE = dt.date(2025, 7, 1)

# Operating-system platforms of endpoint (laptop and phone) backups.
ENDPOINT_PLATFORMS: tuple[str, ...] = ("win32", "darwin", "linux2", "ios", "android", "windows8")


@dataclass(frozen=True)
class Suite:
    """A licensed cloud suite: which licence and consumption columns describe it."""

    name: str
    expiry: str
    seats: str
    state: str


M365 = Suite("m365", "m365_license_expiry", "total_m365_users", "m365_license_state")
GOOGLE = Suite("google", "google_license_expiry", "total_google_users", "google_license_state")
SUITES: tuple[Suite, ...] = (M365, GOOGLE)
SUITE_BY_NAME = {s.name: s for s in SUITES}


@dataclass(frozen=True)
class CloudApp:
    """A backed-up cloud application, recognised by its device platform."""

    name: str
    platform: str
    suite: Suite


CLOUD_APPS: tuple[CloudApp, ...] = (
    CloudApp("exchange", "Office 365 Exchange Online", M365),
    CloudApp("onedrive", "Office 365 OneDrive", M365),
    CloudApp("gmail", "G Suite Gmail", GOOGLE),
    CloudApp("gdrive", "G Suite Google Drive", GOOGLE),
)


@dataclass(frozen=True)
class ResourceWorkload:
    """A cloud resource kind that is counted when its tenant is entitled."""

    name: str
    kind: str
    suite: Suite
    needs_enabled: bool


RESOURCE_WORKLOADS: tuple[ResourceWorkload, ...] = (
    ResourceWorkload("sharepoint", "site", M365, True),
    ResourceWorkload("public_folders", "public_folder", M365, False),
    ResourceWorkload("shared_drives", "shared_drive", GOOGLE, True),
)

# Kinds read by the unfiltered resource totals.
RESOURCE_TOTAL_KINDS: tuple[str, ...] = ("site", "public_folder", "shared_drive", "team")

# Kinds of group storage statistics and the column each one is reported in.
GROUP_STAT_KINDS: tuple[tuple[str, str], ...] = (
    ("group_metadata", "group_metadata_gib"),
    ("planner", "planner_gib"),
    ("gmb", "gmb_gib"),
)

# Scorecard rows in published order, with the suite each belongs to.
WORKLOADS: tuple[tuple[str, str], ...] = (
    ("exchange", "m365"),
    ("onedrive", "m365"),
    ("sharepoint", "m365"),
    ("teams", "m365"),
    ("groups", "m365"),
    ("public_folders", "m365"),
    ("gmail", "google"),
    ("gdrive", "google"),
    ("shared_drives", "google"),
    ("endpoint", "endpoint"),
)
SCORECARD_METRICS: tuple[str, ...] = ("tenants", "licensed_users", "active_users", "active_objects", "storage_gib")

# Workloads of the per-tenant footprint: device platforms and resource kinds.
FOOTPRINT_DEVICE_APPS: tuple[tuple[str, str], ...] = tuple((a.name, a.platform) for a in CLOUD_APPS)
FOOTPRINT_RESOURCE_KINDS: tuple[tuple[str, str], ...] = (
    ("sharepoint", "site"),
    ("teams", "team"),
    ("public_folders", "public_folder"),
    ("shared_drives", "shared_drive"),
    ("groups", "group"),
)

# Billing service names used as cost buckets.
S3 = "Amazon Simple Storage Service"
DYNAMODB = "Amazon DynamoDB"
EC2 = "Amazon Elastic Compute Cloud - Compute"
RDS = "Amazon Relational Database Service"
ENTERPRISE_SUPPORT = "AWS Support (Enterprise)"
GOV_REGION = "us-gov-west-1"
SERVICE_TAG = "app:service"

# Archive storage usage types: Glacier Instant Retrieval byte-hours and
# small-object overhead, per region prefix.  A closed list, matched exactly.
GIR_USAGE_TYPES: tuple[str, ...] = (
    "AFS1-TimedStorage-GIR-ByteHrs", "APE1-TimedStorage-GIR-ByteHrs",
    "APN1-TimedStorage-GIR-ByteHrs", "APN2-TimedStorage-GIR-ByteHrs",
    "APS1-TimedStorage-GIR-ByteHrs", "APS2-TimedStorage-GIR-ByteHrs",
    "APS3-TimedStorage-GIR-ByteHrs", "CAN1-TimedStorage-GIR-ByteHrs",
    "EU-TimedStorage-GIR-ByteHrs", "EUC1-TimedStorage-GIR-ByteHrs",
    "EUN1-TimedStorage-GIR-ByteHrs", "EUW2-TimedStorage-GIR-ByteHrs",
    "EUW3-TimedStorage-GIR-ByteHrs", "SAE1-TimedStorage-GIR-ByteHrs",
    "TimedStorage-GIR-ByteHrs", "TimedStorage-GIR-SmObjects",
    "UGW1-TimedStorage-GIR-ByteHrs", "USE2-TimedStorage-GIR-ByteHrs",
    "USE2-TimedStorage-GIR-SmObjects", "USW1-TimedStorage-GIR-ByteHrs",
    "USW2-TimedStorage-GIR-ByteHrs",
)


@dataclass(frozen=True)
class BillingScope:
    """Which current billing lines a cost or usage figure reads.

    ``None`` means "no test" for an inclusion list.  Exclusions let a null
    dimension through, as a remote "not" filter does.
    """

    name: str
    accounts: tuple[str, ...] | None = None
    regions: tuple[str, ...] | None = None
    exclude_regions: tuple[str, ...] = ()
    services: tuple[str, ...] | None = None
    exclude_record_types: tuple[str, ...] = ("Credit", "Refund")
    usage_types: tuple[str, ...] | None = None
    usage_type_groups: tuple[str, ...] | None = None
    operations: tuple[str, ...] | None = None
    tag_key: str = SERVICE_TAG
    tag_values: tuple[str, ...] | None = None


@dataclass(frozen=True)
class CostBreakdown:
    """A cost scope with named service buckets and services left out of the total."""

    scope: BillingScope
    buckets: tuple[tuple[str, str], ...]
    total_excludes: tuple[str, ...] = ()


# Linked billing accounts of this deployment: the storage accounts, the public
# deployment's accounts, the government account (also used for some public
# spend), and the accounts reported in their own cost blocks.  Override per site.
STORAGE_ACCOUNTS = ("731046285527", "731046285535", "731046285543")
PUBLIC_ACCOUNTS = ("731046285519", "731046285527", "731046285535")
GOV_ACCOUNT = "731046285519"
REPORTED_ACCOUNTS = ("731046285551", "731046285568")

STANDARD_STORAGE = BillingScope(
    name="standard_storage",
    accounts=STORAGE_ACCOUNTS,
    exclude_regions=(GOV_REGION,),
    services=(S3,),
    usage_type_groups=("S3: Storage - Standard", "S3: Storage - Standard Infrequent Access"),
    tag_values=("storage",),
)

ARCHIVE_STORAGE = BillingScope(
    name="archive_storage",
    accounts=STORAGE_ACCOUNTS,
    exclude_regions=(GOV_REGION,),
    services=(S3,),
    usage_types=GIR_USAGE_TYPES,
    operations=("GlacierInstantRetrievalStorage",),
)

PUBLIC_COST = CostBreakdown(
    scope=BillingScope(
        name="public_cost",
        accounts=PUBLIC_ACCOUNTS,
        exclude_regions=(GOV_REGION,),
        exclude_record_types=("Credit", "Refund", "Support_fee", "Upfront_reservation_fee"),
    ),
    buckets=(("s3_cost", S3), ("dynamodb_cost", DYNAMODB), ("ec2_cost", EC2)),
    total_excludes=(ENTERPRISE_SUPPORT,),
)

GOV_COST = CostBreakdown(
    scope=BillingScope(name="gov_cost", accounts=(GOV_ACCOUNT,), regions=(GOV_REGION,)),
    buckets=(("s3_cost", S3), ("dynamodb_cost", DYNAMODB), ("ec2_cost", EC2), ("rds_cost", RDS)),
)

ACCOUNT_COST = CostBreakdown(
    scope=BillingScope(
        name="account_cost",
        accounts=REPORTED_ACCOUNTS,
        exclude_record_types=("Credit", "Refund", "Enterprise Discount Program Discount"),
    ),
    buckets=(("dynamodb_cost", DYNAMODB), ("ec2_cost", EC2), ("rds_cost", RDS), ("s3_cost", S3)),
)

# Usage reports: the deployments that mail them and the report scopes they feed.
DEPLOYMENTS: tuple[str, ...] = ("us0", "ap1", "gov")
PUBLIC_DEPLOYMENTS: tuple[str, ...] = ("us0", "ap1")
GOV_DEPLOYMENTS: tuple[str, ...] = ("gov",)
LIVE_STATES: tuple[str, ...] = ("Expiring soon", "Active", "Created")
USAGE_MEASURES: tuple[tuple[str, str], ...] = (
    ("licensed_users", "licensed_users"),
    ("active_users", "users_with_device"),
    ("storage_used_gb", "storage_used_gb"),
    ("s3_usage_gb", "s3_usage_gb"),
)
# CSV headers of the usage report and the column each one lands in.
REPORT_HEADERS: tuple[tuple[str, str], ...] = (
    ("customer_name", "Customer Name"),
    ("customer_state", "Customer State"),
    ("customer_type", "Customer Type"),
    ("licensed_users", "Licensed Users"),
    ("users_with_device", "Users with at least 1 device"),
    ("storage_used_gb", "Storage_Used_In_GB"),
    ("s3_usage_gb", "S3_Usage_In_GB"),
)


@dataclass(frozen=True)
class MailRules:
    """How weekly report mails are recognised and assigned to a deployment."""

    phrases: tuple[str, ...] = ("Cloud Weekly Report", "AP1_Cloud Weekly Report", "GovCloud Weekly Report")
    # Ordered (marker, deployment) tests on the subject; the first hit wins.
    markers: tuple[tuple[str, str], ...] = (("AP1", "ap1"), ("GovCloud", "gov"))
    default_deployment: str = "us0"
    window_days: int = 7
    max_distance_days: int = 7


MAIL_RULES = MailRules()

# First and last months the usage-report files are matched to.
USAGE_FIRST_PERIOD = dt.date(2023, 6, 1)
LEDGER_FIRST_PERIOD = dt.date(2023, 7, 1)
REPORT_FILE_MAX_DAYS = 7


@dataclass(frozen=True)
class LedgerCarry:
    """Hand-kept metrics a report copies forward from its previous period."""

    report: str
    metrics: tuple[str, ...] = field(default_factory=tuple)


PUBLIC_LEDGER_CARRY = LedgerCarry("public_ledger", ("allocated_support_cost", "allocated_ops_cost"))
GOV_LEDGER_CARRY = LedgerCarry("gov_ledger", ("allocated_support_cost",))
GOV_MATRIX_CARRY = LedgerCarry("gov_cost_matrix", ("headcount_share",))
ACCOUNT_MATRIX_CARRY = LedgerCarry("account_cost_matrix", ("budget",))

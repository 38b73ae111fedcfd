"""Spark DDL schemas of the input tables."""

TENANT = "id bigint, shard string, name string, status string, created_at timestamp"
TENANT_LICENSE = (
    "id bigint, shard string, customerid bigint, type string, m365_license_expiry bigint, total_m365_users bigint, "
    "google_license_expiry bigint, total_google_users bigint, timelimit bigint, total_device_users bigint, updated_at timestamp"
)
APP_USER = "id bigint, shard string, customerid bigint, email string, user_disabled int, created_at timestamp"
APP_CONSUMPTION = (
    "id bigint, shard string, customerid bigint, user_id bigint, m365_license_state int, google_license_state int, "
    "updated_at timestamp"
)
DEVICE = (
    "id bigint, shard string, customerid bigint, user_id bigint, cplatform string, device_disabled int, "
    "cloudapp_backup_initiated boolean, fstotalu bigint, total_data_usage bigint, device_name string, last_backup_at timestamp"
)
CLOUD_RESOURCE = (
    "id bigint, shard string, kind string, customerid bigint, name string, enabled int, configured int, fstotalu bigint, "
    "updated_at timestamp"
)
RESOURCE_STAT = (
    "id bigint, shard string, kind string, teamid bigint, groupid bigint, customerid bigint, fstotalu bigint, "
    "collected_at timestamp"
)
USAGE_REPORT_ROW = (
    "file_name string, customer_id string, customer_name string, customer_state string, customer_type string, "
    "licensed_users string, users_with_device string, storage_used_gb string, s3_usage_gb string, region string"
)
ATTACHMENT_BLOB = "message_id string, attachment_id string, data string"

-- Enabled backed-up accounts of commercially licensed tenants and their GiB, per cloud app and shard.
WITH apps(app, platform, suite) AS (VALUES
    ('exchange', 'Office 365 Exchange Online', 'm365'), ('onedrive', 'Office 365 OneDrive', 'm365'),
    ('gmail', 'G Suite Gmail', 'google'), ('gdrive', 'G Suite Google Drive', 'google')),
shards(shard) AS (VALUES ('us0'), ('ap1')),
q AS (
    SELECT a.app, d.shard, d.device_disabled, d.fstotalu
    FROM tenant t
    JOIN tenant_license l ON l.shard = t.shard AND l.customerid = t.id
    JOIN device d ON d.shard = t.shard AND d.customerid = t.id
    JOIN app_user u ON u.shard = t.shard AND u.id = d.user_id AND u.customerid = t.id
    JOIN apps a ON a.platform = d.cplatform
    WHERE l.type = 'Commercial' AND d.cloudapp_backup_initiated
      AND CASE a.suite WHEN 'm365' THEN l.m365_license_expiry ELSE l.google_license_expiry END > 1751328000
),
per AS (
    SELECT a.app, h.shard, count(CASE WHEN q.device_disabled = 0 THEN 1 END)::BIGINT AS active_objects,
           coalesce(sum(q.fstotalu), 0) AS b
    FROM apps a CROSS JOIN shards h LEFT JOIN q ON q.app = a.app AND q.shard = h.shard
    GROUP BY a.app, h.shard
)
SELECT app, shard, active_objects, b / 1073741824.0 AS storage_gib FROM per
UNION ALL
SELECT app, 'all', sum(active_objects)::BIGINT, sum(b) / 1073741824.0 FROM per GROUP BY app

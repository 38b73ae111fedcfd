-- Per tenant and cloud app: enabled accounts and GiB behind the cloud app totals.
WITH apps(app, platform, suite) AS (VALUES
    ('exchange', 'Office 365 Exchange Online', 'm365'), ('onedrive', 'Office 365 OneDrive', 'm365'),
    ('gmail', 'G Suite Gmail', 'google'), ('gdrive', 'G Suite Google Drive', 'google'))
SELECT a.app, d.shard, t.id AS customerid,
       count(CASE WHEN d.device_disabled = 0 THEN 1 END)::BIGINT AS active_objects,
       coalesce(sum(d.fstotalu), 0) / 1073741824.0 AS storage_gib
FROM tenant t
JOIN tenant_license l ON l.shard = t.shard AND l.customerid = t.id
JOIN device d ON d.shard = t.shard AND d.customerid = t.id
JOIN app_user u ON u.shard = t.shard AND u.id = d.user_id AND u.customerid = t.id
JOIN apps a ON a.platform = d.cplatform
WHERE l.type = 'Commercial' AND d.cloudapp_backup_initiated
  AND CASE a.suite WHEN 'm365' THEN l.m365_license_expiry ELSE l.google_license_expiry END > 1751328000
GROUP BY a.app, d.shard, t.id

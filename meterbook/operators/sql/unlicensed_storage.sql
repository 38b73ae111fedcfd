-- Per tenant and workload: stored data that no valid licence of the tenant covers, with the latest expiry it ever had.
WITH stored AS (
    SELECT shard, customerid, CASE cplatform WHEN 'Office 365 Exchange Online' THEN 'exchange' WHEN 'Office 365 OneDrive' THEN 'onedrive'
               WHEN 'G Suite Gmail' THEN 'gmail' WHEN 'G Suite Google Drive' THEN 'gdrive' END AS workload, fstotalu AS b
    FROM device WHERE cplatform IN ('Office 365 Exchange Online', 'Office 365 OneDrive', 'G Suite Gmail', 'G Suite Google Drive')
    UNION ALL SELECT shard, customerid, 'endpoint', total_data_usage FROM device WHERE cplatform IN ('win32', 'darwin', 'linux2', 'ios', 'android', 'windows8')
    UNION ALL SELECT shard, customerid, CASE kind WHEN 'site' THEN 'sharepoint' WHEN 'team' THEN 'teams' ELSE kind || 's' END, fstotalu
    FROM cloud_resource WHERE kind IN ('site', 'team', 'public_folder', 'shared_drive', 'group')
    UNION ALL SELECT shard, customerid, 'team_conversations', fstotalu FROM resource_stat WHERE kind = 'conversation'
),
per_tenant AS (SELECT shard, customerid, workload, count(*) AS objects, sum(b) AS b FROM stored WHERE customerid IS NOT NULL GROUP BY ALL HAVING sum(b) > 0),
licences AS (
    SELECT p.*, CASE WHEN workload = 'endpoint' THEN l.timelimit WHEN workload IN ('gmail', 'gdrive', 'shared_drives') THEN l.google_license_expiry ELSE l.m365_license_expiry END AS expiry,
           workload <> 'endpoint' OR l.total_device_users <> 0 AS counts
    FROM per_tenant p LEFT JOIN tenant_license l USING (shard, customerid)
)
SELECT shard, customerid, workload, objects, b / 1073741824.0 AS storage_gib, max(nullif(expiry, 0)) AS last_expiry
FROM licences GROUP BY shard, customerid, workload, objects, b HAVING NOT coalesce(bool_or(expiry > 1751328000 AND counts), false)

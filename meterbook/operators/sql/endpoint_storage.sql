-- Endpoint data GiB of enabled users' devices, once per live licence row of the device's tenant.
WITH shards(shard) AS (VALUES ('us0'), ('ap1')),
q AS (
    SELECT d.shard, d.total_data_usage FROM device d
    JOIN app_user u ON u.shard = d.shard AND u.id = d.user_id AND u.user_disabled = 0
    JOIN tenant_license l ON l.shard = d.shard AND l.customerid = d.customerid
         AND l.total_device_users <> 0 AND l.timelimit > 1751328000
    WHERE d.cplatform IN ('win32', 'darwin', 'linux2', 'ios', 'android', 'windows8')
),
per AS (SELECT h.shard, coalesce(sum(q.total_data_usage), 0) AS b FROM shards h LEFT JOIN q ON q.shard = h.shard GROUP BY h.shard)
SELECT shard, b / 1073741824.0 AS storage_gib FROM per
UNION ALL SELECT 'all', sum(b) / 1073741824.0 FROM per

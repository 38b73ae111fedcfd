-- Per tenant: endpoint users, device owners and endpoint GiB.
WITH ep AS (
    SELECT u.shard, u.customerid, u.id, u.user_disabled FROM app_user u
    WHERE EXISTS (SELECT 1 FROM tenant_license l WHERE l.shard = u.shard AND l.customerid = u.customerid
                  AND l.total_device_users <> 0 AND l.timelimit > 1751328000)
      AND EXISTS (SELECT 1 FROM device d WHERE d.shard = u.shard AND d.user_id = u.id
                  AND d.cplatform IN ('win32', 'darwin', 'linux2', 'ios', 'android', 'windows8'))
),
people AS (
    SELECT shard, customerid, count(DISTINCT CASE WHEN user_disabled = 0 THEN id END) AS active_users,
           count(DISTINCT id) AS device_owners
    FROM ep GROUP BY shard, customerid
),
stor AS (
    SELECT d.shard, d.customerid, sum(coalesce(d.total_data_usage, 0)) AS b FROM device d
    JOIN app_user u ON u.shard = d.shard AND u.id = d.user_id AND u.user_disabled = 0
    JOIN tenant_license l ON l.shard = d.shard AND l.customerid = d.customerid
         AND l.total_device_users <> 0 AND l.timelimit > 1751328000
    WHERE d.cplatform IN ('win32', 'darwin', 'linux2', 'ios', 'android', 'windows8')
    GROUP BY d.shard, d.customerid
),
j AS (
    SELECT coalesce(p.shard, s.shard) AS shard, coalesce(p.customerid, s.customerid) AS customerid,
           coalesce(p.active_users, 0)::BIGINT AS active_users, coalesce(p.device_owners, 0)::BIGINT AS device_owners,
           coalesce(s.b, 0) / 1073741824.0 AS storage_gib
    FROM people p FULL OUTER JOIN stor s ON p.shard = s.shard AND p.customerid = s.customerid
)
SELECT * FROM j WHERE active_users <> 0 OR device_owners <> 0 OR storage_gib <> 0

-- Per tenant and suite: seats bought, users that consume them, seats left over and the next expiry.
WITH held AS (
    SELECT l.*, l.type = 'Commercial' AND EXISTS (SELECT 1 FROM tenant t WHERE t.shard = l.shard AND t.id = l.customerid) AS commercial FROM tenant_license l
),
bought AS (
    SELECT 'm365' AS suite, shard, customerid, total_m365_users AS n, m365_license_expiry AS expiry FROM held
    WHERE commercial AND m365_license_expiry > 1751328000 AND total_m365_users > 0
    UNION ALL SELECT 'google', shard, customerid, total_google_users, google_license_expiry FROM held
    WHERE commercial AND google_license_expiry > 1751328000 AND total_google_users > 0
    UNION ALL SELECT 'endpoint', shard, customerid, total_device_users, timelimit FROM held WHERE total_device_users <> 0 AND timelimit > 1751328000
),
used AS (
    SELECT 'm365' AS suite, shard, customerid, count(*) AS n FROM app_consumption WHERE m365_license_state = 1 GROUP BY ALL
    UNION ALL SELECT 'google', shard, customerid, count(*) FROM app_consumption WHERE google_license_state = 1 GROUP BY ALL
    UNION ALL SELECT 'endpoint', shard, customerid, count(DISTINCT id) FROM app_user u
    WHERE user_disabled = 0 AND EXISTS (SELECT 1 FROM device d WHERE d.shard = u.shard AND d.user_id = u.id AND d.cplatform IN ('win32', 'darwin', 'linux2', 'ios', 'android', 'windows8'))
    GROUP BY ALL
)
SELECT b.suite, b.shard, b.customerid, sum(b.n)::BIGINT AS seats, coalesce(any_value(u.n), 0)::BIGINT AS active_users,
       (sum(b.n) - coalesce(any_value(u.n), 0))::BIGINT AS unused_seats, min(b.expiry) AS next_expiry
FROM bought b LEFT JOIN used u USING (suite, shard, customerid) GROUP BY b.suite, b.shard, b.customerid

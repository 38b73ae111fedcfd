-- Tenants with two or more valid licence rows for a suite.
WITH rows_ AS (
    SELECT 'm365' AS suite, l.shard, l.customerid, l.type, l.total_m365_users AS seats
    FROM tenant_license l JOIN tenant t ON t.shard = l.shard AND t.id = l.customerid
    WHERE l.m365_license_expiry > 1751328000
    UNION ALL
    SELECT 'google', l.shard, l.customerid, l.type, l.total_google_users
    FROM tenant_license l JOIN tenant t ON t.shard = l.shard AND t.id = l.customerid
    WHERE l.google_license_expiry > 1751328000
)
SELECT suite, shard, customerid, count(*)::BIGINT AS licence_rows,
       sum(CASE WHEN type = 'Commercial' THEN 1 ELSE 0 END)::BIGINT AS commercial_rows,
       coalesce(sum(seats), 0)::BIGINT AS seats
FROM rows_ GROUP BY suite, shard, customerid HAVING count(*) >= 2

-- Consuming rows of commercially licensed tenants, once per licence row, per suite and shard.
WITH suites(suite) AS (VALUES ('m365'), ('google')),
shards(shard) AS (VALUES ('us0'), ('ap1')),
q AS (
    SELECT 'm365' AS suite, l.shard
    FROM tenant t JOIN tenant_license l ON t.shard = l.shard AND t.id = l.customerid
    JOIN app_consumption c ON c.shard = t.shard AND c.customerid = t.id
    WHERE l.type = 'Commercial' AND l.m365_license_expiry > 1751328000 AND c.m365_license_state = 1
    UNION ALL
    SELECT 'google', l.shard
    FROM tenant t JOIN tenant_license l ON t.shard = l.shard AND t.id = l.customerid
    JOIN app_consumption c ON c.shard = t.shard AND c.customerid = t.id
    WHERE l.type = 'Commercial' AND l.google_license_expiry > 1751328000 AND c.google_license_state = 1
),
per AS (
    SELECT s.suite, h.shard, count(q.suite)::BIGINT AS active_users
    FROM suites s CROSS JOIN shards h LEFT JOIN q ON q.suite = s.suite AND q.shard = h.shard
    GROUP BY s.suite, h.shard
)
SELECT * FROM per
UNION ALL
SELECT suite, 'all', sum(active_users)::BIGINT FROM per GROUP BY suite

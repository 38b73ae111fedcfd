-- Seated commercial licence rows of existing tenants and their seats, per suite and shard.
WITH suites(suite) AS (VALUES ('m365'), ('google')),
shards(shard) AS (VALUES ('us0'), ('ap1')),
q AS (
    SELECT 'm365' AS suite, l.shard, l.total_m365_users AS seats
    FROM tenant t JOIN tenant_license l ON t.shard = l.shard AND t.id = l.customerid
    WHERE l.type = 'Commercial' AND l.m365_license_expiry > 1751328000 AND l.total_m365_users > 0
    UNION ALL
    SELECT 'google', l.shard, l.total_google_users
    FROM tenant t JOIN tenant_license l ON t.shard = l.shard AND t.id = l.customerid
    WHERE l.type = 'Commercial' AND l.google_license_expiry > 1751328000 AND l.total_google_users > 0
),
per AS (
    SELECT s.suite, h.shard, count(q.suite)::BIGINT AS tenants, coalesce(sum(q.seats), 0)::BIGINT AS licensed_users
    FROM suites s CROSS JOIN shards h LEFT JOIN q ON q.suite = s.suite AND q.shard = h.shard
    GROUP BY s.suite, h.shard
)
SELECT * FROM per
UNION ALL
SELECT suite, 'all', sum(tenants)::BIGINT, sum(licensed_users)::BIGINT FROM per GROUP BY suite

-- Live endpoint licence rows and their seats per shard.
WITH shards(shard) AS (VALUES ('us0'), ('ap1')),
q AS (SELECT shard, total_device_users FROM tenant_license WHERE total_device_users <> 0 AND timelimit > 1751328000),
per AS (
    SELECT h.shard, count(q.shard)::BIGINT AS tenants, coalesce(sum(q.total_device_users), 0)::BIGINT AS seats
    FROM shards h LEFT JOIN q ON q.shard = h.shard GROUP BY h.shard
)
SELECT * FROM per UNION ALL SELECT 'all', sum(tenants)::BIGINT, sum(seats)::BIGINT FROM per

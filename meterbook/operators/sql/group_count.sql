-- Configured Microsoft 365 groups per shard, no licence test.
WITH shards(shard) AS (VALUES ('us0'), ('ap1')),
per AS (
    SELECT h.shard, count(r.id)::BIGINT AS groups FROM shards h
    LEFT JOIN cloud_resource r ON r.shard = h.shard AND r.kind = 'group' AND r.configured = 1
    GROUP BY h.shard
)
SELECT * FROM per UNION ALL SELECT 'all', sum(groups)::BIGINT FROM per

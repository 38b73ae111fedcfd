-- All enabled devices and their GiB per shard, no licence or platform test.
WITH shards(shard) AS (VALUES ('us0'), ('ap1')),
per AS (
    SELECT h.shard, count(d.shard)::BIGINT AS devices, coalesce(sum(d.fstotalu), 0) AS b
    FROM shards h LEFT JOIN device d ON d.shard = h.shard AND d.device_disabled = 0 GROUP BY h.shard
)
SELECT shard, devices, b / 1073741824.0 AS storage_gib FROM per
UNION ALL SELECT 'all', sum(devices)::BIGINT, sum(b) / 1073741824.0 FROM per

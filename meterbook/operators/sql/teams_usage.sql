-- Configured (team, stat row) pairs of entitled enabled teams and their combined GiB, per shard.
WITH shards(shard) AS (VALUES ('us0'), ('ap1')),
pairs AS (
    SELECT t.shard, t.configured, t.fstotalu AS tb, s.fstotalu AS sb
    FROM cloud_resource t
    JOIN resource_stat s ON s.shard = t.shard AND s.teamid = t.id AND s.kind = 'conversation'
    WHERE t.kind = 'team' AND t.enabled = 1
      AND EXISTS (SELECT 1 FROM tenant_license l WHERE l.shard = t.shard AND l.customerid = t.customerid AND l.m365_license_expiry > 1751328000)
      AND EXISTS (SELECT 1 FROM tenant_license l WHERE l.shard = s.shard AND l.customerid = s.customerid AND l.m365_license_expiry > 1751328000)
),
per AS (
    SELECT h.shard, count(CASE WHEN p.configured = 1 THEN 1 END)::BIGINT AS active_objects,
           coalesce(sum(p.tb), 0) + coalesce(sum(p.sb), 0) AS b
    FROM shards h LEFT JOIN pairs p ON p.shard = h.shard GROUP BY h.shard
)
SELECT shard, active_objects, b / 1073741824.0 AS storage_gib FROM per
UNION ALL SELECT 'all', sum(active_objects)::BIGINT, sum(b) / 1073741824.0 FROM per

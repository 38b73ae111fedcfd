-- Teams usage counting each joined team once.
WITH shards(shard) AS (VALUES ('us0'), ('ap1')),
pairs AS (
    SELECT t.shard, t.id, t.configured, t.fstotalu AS tb, s.fstotalu AS sb
    FROM cloud_resource t
    JOIN resource_stat s ON s.shard = t.shard AND s.teamid = t.id AND s.kind = 'conversation'
    WHERE t.kind = 'team' AND t.enabled = 1
      AND EXISTS (SELECT 1 FROM tenant_license l WHERE l.shard = t.shard AND l.customerid = t.customerid AND l.m365_license_expiry > 1751328000)
      AND EXISTS (SELECT 1 FROM tenant_license l WHERE l.shard = s.shard AND l.customerid = s.customerid AND l.m365_license_expiry > 1751328000)
),
teams AS (SELECT DISTINCT shard, id, configured, tb FROM pairs),
per AS (
    SELECT h.shard,
           (SELECT count(*) FROM teams t WHERE t.shard = h.shard AND t.configured = 1)::BIGINT AS active_objects,
           coalesce((SELECT sum(tb) FROM teams t WHERE t.shard = h.shard), 0)
             + coalesce((SELECT sum(sb) FROM pairs p WHERE p.shard = h.shard), 0) AS b
    FROM shards h
)
SELECT shard, active_objects, b / 1073741824.0 AS storage_gib FROM per
UNION ALL SELECT 'all', sum(active_objects)::BIGINT, sum(b) / 1073741824.0 FROM per

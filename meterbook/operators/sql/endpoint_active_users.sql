-- Distinct enabled users owning an endpoint device under a live endpoint licence, per shard.
WITH shards(shard) AS (VALUES ('us0'), ('ap1')),
q AS (
    SELECT DISTINCT u.shard, u.id FROM app_user u
    WHERE u.user_disabled = 0
      AND EXISTS (SELECT 1 FROM tenant_license l WHERE l.shard = u.shard AND l.customerid = u.customerid
                  AND l.total_device_users <> 0 AND l.timelimit > 1751328000)
      AND EXISTS (SELECT 1 FROM device d WHERE d.shard = u.shard AND d.user_id = u.id
                  AND d.cplatform IN ('win32', 'darwin', 'linux2', 'ios', 'android', 'windows8'))
),
per AS (SELECT h.shard, count(q.id)::BIGINT AS users FROM shards h LEFT JOIN q ON q.shard = h.shard GROUP BY h.shard)
SELECT * FROM per UNION ALL SELECT 'all', sum(users)::BIGINT FROM per

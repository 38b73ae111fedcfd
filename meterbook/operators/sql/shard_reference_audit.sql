-- Per reference between the sharded tables and shard: rows, and those with a blank, missing or another tenant's reference.
WITH uses AS (
    SELECT 'tenant_license.customerid' AS reference, shard, customerid AS ref, 'tenant' AS target, customerid AS owner FROM tenant_license
    UNION ALL SELECT 'app_user.customerid', shard, customerid, 'tenant', customerid FROM app_user
    UNION ALL SELECT 'app_consumption.customerid', shard, customerid, 'tenant', customerid FROM app_consumption
    UNION ALL SELECT 'app_consumption.user_id', shard, user_id, 'user', customerid FROM app_consumption
    UNION ALL SELECT 'device.customerid', shard, customerid, 'tenant', customerid FROM device
    UNION ALL SELECT 'device.user_id', shard, user_id, 'user', customerid FROM device
    UNION ALL SELECT 'cloud_resource.customerid', shard, customerid, 'tenant', customerid FROM cloud_resource
    UNION ALL SELECT 'resource_stat.customerid', shard, customerid, 'tenant', customerid FROM resource_stat
    UNION ALL SELECT 'resource_stat.teamid', shard, teamid, 'team', customerid FROM resource_stat WHERE kind = 'conversation'
    UNION ALL SELECT 'resource_stat.groupid', shard, groupid, 'group', customerid FROM resource_stat WHERE kind IS DISTINCT FROM 'conversation'
),
named AS (
    SELECT DISTINCT 'tenant' AS target, shard, id, id AS owner FROM tenant
    UNION SELECT 'user', shard, id, customerid FROM app_user
    UNION SELECT kind, shard, id, customerid FROM cloud_resource WHERE kind IN ('team', 'group')
)
SELECT r.reference, s.shard, count(u.reference) AS rows,
       count(*) FILTER (u.reference IS NOT NULL AND u.ref IS NULL) AS blank,
       count(*) FILTER (u.ref IS NOT NULL AND n.id IS NULL) AS missing,
       count(*) FILTER (u.owner <> n.owner) AS other_tenant
FROM (SELECT DISTINCT reference FROM uses) r CROSS JOIN (VALUES ('us0'), ('ap1')) s(shard)
LEFT JOIN uses u ON u.reference = r.reference AND u.shard = s.shard
LEFT JOIN named n ON n.target = u.target AND n.shard = u.shard AND n.id = u.ref
GROUP BY r.reference, s.shard

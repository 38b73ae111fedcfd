-- Products of per-shard aggregates that joins without predicates compute.
WITH shards(shard) AS (VALUES ('us0'), ('ap1')),
lic AS (SELECT * FROM tenant_license WHERE total_device_users <> 0 AND timelimit > 1751328000),
per AS (
    SELECT h.shard,
        (SELECT count(*) FROM tenant t JOIN tenant_license l ON l.shard = t.shard AND l.customerid = t.id
          WHERE t.shard = h.shard AND l.type = 'Commercial' AND l.m365_license_expiry > 1751328000 AND l.total_m365_users > 0)
        * (SELECT count(*) FROM app_consumption c WHERE c.shard = h.shard) AS seated_x_consumption,
        CASE WHEN (SELECT count(*) FROM device d WHERE d.shard = h.shard) > 0 THEN
            (SELECT count(DISTINCT u.id) FROM app_user u WHERE u.shard = h.shard
              AND EXISTS (SELECT 1 FROM lic l WHERE l.shard = u.shard AND l.customerid = u.customerid))
        ELSE 0 END AS endpoint_users,
        coalesce((SELECT sum(d.total_data_usage) FROM device d JOIN lic l ON l.shard = d.shard AND l.customerid = d.customerid
                   WHERE d.shard = h.shard), 0)
        * (SELECT count(*) FROM app_user u WHERE u.shard = h.shard) AS vx
    FROM shards h
)
SELECT shard, seated_x_consumption::BIGINT AS seated_x_consumption, endpoint_users::BIGINT AS endpoint_users,
       vx / 1073741824.0 AS view_gib_x_users FROM per
UNION ALL
SELECT 'all', sum(seated_x_consumption)::BIGINT, sum(endpoint_users)::BIGINT, sum(vx) / 1073741824.0 FROM per

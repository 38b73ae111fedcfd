-- Configured entitled sites, public folders and shared drives and GiB of all entitled ones, per shard.
WITH wl(workload, kind, suite, needs_enabled) AS (VALUES
    ('sharepoint', 'site', 'm365', true), ('public_folders', 'public_folder', 'm365', false),
    ('shared_drives', 'shared_drive', 'google', true)),
shards(shard) AS (VALUES ('us0'), ('ap1')),
q AS (
    SELECT w.workload, r.shard, r.configured, r.fstotalu
    FROM cloud_resource r JOIN wl w ON r.kind = w.kind
    WHERE (NOT w.needs_enabled OR r.enabled = 1)
      AND EXISTS (SELECT 1 FROM tenant_license l WHERE l.shard = r.shard AND l.customerid = r.customerid
                  AND CASE w.suite WHEN 'm365' THEN l.m365_license_expiry ELSE l.google_license_expiry END > 1751328000)
),
per AS (
    SELECT w.workload, h.shard, count(CASE WHEN q.configured = 1 THEN 1 END)::BIGINT AS active_objects,
           coalesce(sum(q.fstotalu), 0) AS b
    FROM wl w CROSS JOIN shards h LEFT JOIN q ON q.workload = w.workload AND q.shard = h.shard
    GROUP BY w.workload, h.shard
)
SELECT workload, shard, active_objects, b / 1073741824.0 AS storage_gib FROM per
UNION ALL
SELECT workload, 'all', sum(active_objects)::BIGINT, sum(b) / 1073741824.0 FROM per GROUP BY workload

-- Per tenant and resource workload: configured entitled resources and GiB of all entitled ones.
WITH wl(workload, kind, suite, needs_enabled) AS (VALUES
    ('sharepoint', 'site', 'm365', true), ('public_folders', 'public_folder', 'm365', false),
    ('shared_drives', 'shared_drive', 'google', true))
SELECT w.workload, r.shard, r.customerid,
       count(CASE WHEN r.configured = 1 THEN 1 END)::BIGINT AS active_objects,
       coalesce(sum(r.fstotalu), 0) / 1073741824.0 AS storage_gib
FROM cloud_resource r JOIN wl w ON r.kind = w.kind
WHERE (NOT w.needs_enabled OR r.enabled = 1)
  AND EXISTS (SELECT 1 FROM tenant_license l WHERE l.shard = r.shard AND l.customerid = r.customerid
              AND CASE w.suite WHEN 'm365' THEN l.m365_license_expiry ELSE l.google_license_expiry END > 1751328000)
GROUP BY w.workload, r.shard, r.customerid

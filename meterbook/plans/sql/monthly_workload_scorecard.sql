-- The monthly workload scorecard: each workload's figures with both shards added.
WITH partials AS (
    WITH shards(shard) AS (VALUES ('us0'), ('ap1')),
    wl(workload, suite) AS (VALUES
        ('exchange', 'm365'), ('onedrive', 'm365'), ('sharepoint', 'm365'), ('teams', 'm365'), ('groups', 'm365'),
        ('public_folders', 'm365'), ('gmail', 'google'), ('gdrive', 'google'), ('shared_drives', 'google'), ('endpoint', 'endpoint')),
    apps(app, platform, suite) AS (VALUES
        ('exchange', 'Office 365 Exchange Online', 'm365'), ('onedrive', 'Office 365 OneDrive', 'm365'),
        ('gmail', 'G Suite Gmail', 'google'), ('gdrive', 'G Suite Google Drive', 'google')),
    seat_rows AS (
        SELECT 'm365' AS suite, l.shard, l.total_m365_users AS seats
        FROM tenant t JOIN tenant_license l ON t.shard = l.shard AND t.id = l.customerid
        WHERE l.type = 'Commercial' AND l.m365_license_expiry > 1751328000 AND l.total_m365_users > 0
        UNION ALL
        SELECT 'google', l.shard, l.total_google_users
        FROM tenant t JOIN tenant_license l ON t.shard = l.shard AND t.id = l.customerid
        WHERE l.type = 'Commercial' AND l.google_license_expiry > 1751328000 AND l.total_google_users > 0
    ),
    seats AS (SELECT suite, shard, count(*) AS tenants, sum(seats) AS licensed_users FROM seat_rows GROUP BY suite, shard),
    active_rows AS (
        SELECT 'm365' AS suite, l.shard
        FROM tenant t JOIN tenant_license l ON t.shard = l.shard AND t.id = l.customerid
        JOIN app_consumption c ON c.shard = t.shard AND c.customerid = t.id
        WHERE l.type = 'Commercial' AND l.m365_license_expiry > 1751328000 AND c.m365_license_state = 1
        UNION ALL
        SELECT 'google', l.shard
        FROM tenant t JOIN tenant_license l ON t.shard = l.shard AND t.id = l.customerid
        JOIN app_consumption c ON c.shard = t.shard AND c.customerid = t.id
        WHERE l.type = 'Commercial' AND l.google_license_expiry > 1751328000 AND c.google_license_state = 1
    ),
    active AS (SELECT suite, shard, count(*) AS active_users FROM active_rows GROUP BY suite, shard),
    app_rows AS (
        SELECT a.app AS workload, d.shard, d.device_disabled, d.fstotalu
        FROM tenant t
        JOIN tenant_license l ON l.shard = t.shard AND l.customerid = t.id
        JOIN device d ON d.shard = t.shard AND d.customerid = t.id
        JOIN app_user u ON u.shard = t.shard AND u.id = d.user_id AND u.customerid = t.id
        JOIN apps a ON a.platform = d.cplatform
        WHERE l.type = 'Commercial' AND d.cloudapp_backup_initiated
          AND CASE a.suite WHEN 'm365' THEN l.m365_license_expiry ELSE l.google_license_expiry END > 1751328000
    ),
    res_wl(workload, kind, suite, needs_enabled) AS (VALUES
        ('sharepoint', 'site', 'm365', true), ('public_folders', 'public_folder', 'm365', false),
        ('shared_drives', 'shared_drive', 'google', true)),
    res_rows AS (
        SELECT w.workload, r.shard, r.configured, r.fstotalu
        FROM cloud_resource r JOIN res_wl w ON r.kind = w.kind
        WHERE (NOT w.needs_enabled OR r.enabled = 1)
          AND EXISTS (SELECT 1 FROM tenant_license l WHERE l.shard = r.shard AND l.customerid = r.customerid
                      AND CASE w.suite WHEN 'm365' THEN l.m365_license_expiry ELSE l.google_license_expiry END > 1751328000)
    ),
    team_rows AS (
        SELECT t.shard, t.configured, t.fstotalu AS tb, s.fstotalu AS sb
        FROM cloud_resource t
        JOIN resource_stat s ON s.shard = t.shard AND s.teamid = t.id AND s.kind = 'conversation'
        WHERE t.kind = 'team' AND t.enabled = 1
          AND EXISTS (SELECT 1 FROM tenant_license l WHERE l.shard = t.shard AND l.customerid = t.customerid AND l.m365_license_expiry > 1751328000)
          AND EXISTS (SELECT 1 FROM tenant_license l WHERE l.shard = s.shard AND l.customerid = s.customerid AND l.m365_license_expiry > 1751328000)
    ),
    objects AS (
        SELECT workload, shard, count(CASE WHEN device_disabled = 0 THEN 1 END) AS active_objects,
               coalesce(sum(fstotalu), 0) / 1073741824.0 AS storage_gib
        FROM app_rows GROUP BY workload, shard
        UNION ALL
        SELECT workload, shard, count(CASE WHEN configured = 1 THEN 1 END), coalesce(sum(fstotalu), 0) / 1073741824.0
        FROM res_rows GROUP BY workload, shard
        UNION ALL
        SELECT 'teams', shard, count(CASE WHEN configured = 1 THEN 1 END), (coalesce(sum(tb), 0) + coalesce(sum(sb), 0)) / 1073741824.0
        FROM team_rows GROUP BY shard
        UNION ALL
        SELECT 'groups', h.shard,
               (SELECT count(*) FROM cloud_resource r WHERE r.shard = h.shard AND r.kind = 'group' AND r.configured = 1),
               coalesce((SELECT sum(fstotalu) FROM resource_stat s WHERE s.shard = h.shard AND s.kind = 'group_metadata'), 0) / 1073741824.0
               + coalesce((SELECT sum(fstotalu) FROM resource_stat s WHERE s.shard = h.shard AND s.kind = 'planner'), 0) / 1073741824.0
               + coalesce((SELECT sum(fstotalu) FROM resource_stat s WHERE s.shard = h.shard AND s.kind = 'gmb'), 0) / 1073741824.0
        FROM shards h
    ),
    ep_lic AS (SELECT * FROM tenant_license WHERE total_device_users <> 0 AND timelimit > 1751328000),
    ep_users AS (
        SELECT DISTINCT u.shard, u.id, u.user_disabled FROM app_user u
        WHERE EXISTS (SELECT 1 FROM ep_lic l WHERE l.shard = u.shard AND l.customerid = u.customerid)
          AND EXISTS (SELECT 1 FROM device d WHERE d.shard = u.shard AND d.user_id = u.id
                      AND d.cplatform IN ('win32', 'darwin', 'linux2', 'ios', 'android', 'windows8'))
    ),
    endpoint AS (
        SELECT h.shard,
               (SELECT count(*) FROM ep_lic l WHERE l.shard = h.shard) AS tenants,
               (SELECT coalesce(sum(total_device_users), 0) FROM ep_lic l WHERE l.shard = h.shard) AS licensed_users,
               (SELECT count(DISTINCT id) FROM ep_users e WHERE e.shard = h.shard AND e.user_disabled = 0) AS active_users,
               (SELECT count(DISTINCT id) FROM ep_users e WHERE e.shard = h.shard) AS active_objects,
               coalesce((SELECT sum(d.total_data_usage) FROM device d
                          JOIN app_user u ON u.shard = d.shard AND u.id = d.user_id AND u.user_disabled = 0
                          JOIN ep_lic l ON l.shard = d.shard AND l.customerid = d.customerid
                          WHERE d.shard = h.shard AND d.cplatform IN ('win32', 'darwin', 'linux2', 'ios', 'android', 'windows8')), 0)
                 / 1073741824.0 AS storage_gib
        FROM shards h
    )
    SELECT DATE '2025-06-01' AS period, w.workload, w.suite,
           coalesce(CASE WHEN w.suite = 'endpoint' THEN e.tenants ELSE s.tenants END, 0)::BIGINT AS tenants,
           coalesce(CASE WHEN w.suite = 'endpoint' THEN e.licensed_users ELSE s.licensed_users END, 0)::BIGINT AS licensed_users,
           coalesce(CASE WHEN w.suite = 'endpoint' THEN e.active_users ELSE a.active_users END, 0)::BIGINT AS active_users,
           coalesce(CASE WHEN w.suite = 'endpoint' THEN e.active_objects ELSE o.active_objects END, 0)::BIGINT AS active_objects,
           coalesce(CASE WHEN w.suite = 'endpoint' THEN e.storage_gib ELSE o.storage_gib END, 0)::DOUBLE AS storage_gib,
           h.shard
    FROM wl w CROSS JOIN shards h
    LEFT JOIN seats s ON s.suite = w.suite AND s.shard = h.shard
    LEFT JOIN active a ON a.suite = w.suite AND a.shard = h.shard
    LEFT JOIN objects o ON o.workload = w.workload AND o.shard = h.shard
    LEFT JOIN endpoint e ON e.shard = h.shard
)
SELECT period, workload, suite, sum(tenants)::BIGINT AS tenants, sum(licensed_users)::BIGINT AS licensed_users,
       sum(active_users)::BIGINT AS active_users, sum(active_objects)::BIGINT AS active_objects,
       sum(storage_gib)::DOUBLE AS storage_gib
FROM partials GROUP BY period, workload, suite

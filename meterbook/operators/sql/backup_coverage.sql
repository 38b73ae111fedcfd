-- Per tenant and suite: users that consume a paid seat, those with a running mailbox or drive backup, and those with neither.
WITH suites AS (
    SELECT 'm365' AS suite, shard, customerid, user_id FROM app_consumption c WHERE m365_license_state = 1 AND EXISTS (
        SELECT 1 FROM tenant_license l JOIN tenant t ON t.shard = l.shard AND t.id = l.customerid
        WHERE l.shard = c.shard AND l.customerid = c.customerid AND l.type = 'Commercial' AND l.m365_license_expiry > 1751328000)
    UNION SELECT 'google', shard, customerid, user_id FROM app_consumption c WHERE google_license_state = 1 AND EXISTS (
        SELECT 1 FROM tenant_license l JOIN tenant t ON t.shard = l.shard AND t.id = l.customerid
        WHERE l.shard = c.shard AND l.customerid = c.customerid AND l.type = 'Commercial' AND l.google_license_expiry > 1751328000)
),
platforms(cplatform, suite, kind) AS (VALUES ('Office 365 Exchange Online', 'm365', 'mail'), ('Office 365 OneDrive', 'm365', 'drive'),
                                             ('G Suite Gmail', 'google', 'mail'), ('G Suite Google Drive', 'google', 'drive')),
running AS (SELECT DISTINCT suite, kind, shard, customerid, user_id FROM device JOIN platforms USING (cplatform) WHERE cloudapp_backup_initiated AND device_disabled = 0)
SELECT s.suite, s.shard, s.customerid, count(*) AS consuming_users, count(m.user_id) AS mail_users, count(d.user_id) AS drive_users,
       count(*) FILTER (m.user_id IS NULL AND d.user_id IS NULL) AS unprotected_users
FROM suites s
LEFT JOIN running m ON m.kind = 'mail' AND (m.suite, m.shard, m.customerid, m.user_id) = (s.suite, s.shard, s.customerid, s.user_id)
LEFT JOIN running d ON d.kind = 'drive' AND (d.suite, d.shard, d.customerid, d.user_id) = (s.suite, s.shard, s.customerid, s.user_id)
WHERE s.user_id IS NOT NULL GROUP BY s.suite, s.shard, s.customerid

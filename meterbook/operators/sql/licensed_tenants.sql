-- Every valid licence row of an existing tenant, once per suite.
WITH lic AS (
    SELECT l.* FROM tenant_license l
    WHERE EXISTS (SELECT 1 FROM tenant t WHERE t.shard = l.shard AND t.id = l.customerid)
)
SELECT 'm365' AS suite, shard, customerid, id AS licence_id, type, total_m365_users AS seats,
       coalesce(type = 'Commercial', false) AS commercial
FROM lic WHERE m365_license_expiry > 1751328000
UNION ALL
SELECT 'google', shard, customerid, id, type, total_google_users, coalesce(type = 'Commercial', false)
FROM lic WHERE google_license_expiry > 1751328000

-- Customer ids per shard and suite holding an unexpired licence of any type.
SELECT 'm365' AS suite, shard, customerid FROM tenant_license
WHERE customerid IS NOT NULL AND m365_license_expiry > 1751328000
UNION
SELECT 'google', shard, customerid FROM tenant_license
WHERE customerid IS NOT NULL AND google_license_expiry > 1751328000

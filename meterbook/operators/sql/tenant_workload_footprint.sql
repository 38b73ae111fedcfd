-- Objects and backed-up GiB per tenant and workload, no licence or state test.
WITH src AS (
    SELECT shard, customerid,
           CASE cplatform WHEN 'Office 365 Exchange Online' THEN 'exchange' WHEN 'Office 365 OneDrive' THEN 'onedrive'
                WHEN 'G Suite Gmail' THEN 'gmail' WHEN 'G Suite Google Drive' THEN 'gdrive'
                WHEN 'win32' THEN 'endpoint' WHEN 'darwin' THEN 'endpoint' WHEN 'linux2' THEN 'endpoint'
                WHEN 'ios' THEN 'endpoint' WHEN 'android' THEN 'endpoint' WHEN 'windows8' THEN 'endpoint' END AS workload,
           CASE WHEN cplatform IN ('win32', 'darwin', 'linux2', 'ios', 'android', 'windows8') THEN total_data_usage ELSE fstotalu END AS b
    FROM device
    UNION ALL
    SELECT shard, customerid,
           CASE kind WHEN 'site' THEN 'sharepoint' WHEN 'team' THEN 'teams' WHEN 'public_folder' THEN 'public_folders'
                WHEN 'shared_drive' THEN 'shared_drives' WHEN 'group' THEN 'groups' END,
           fstotalu
    FROM cloud_resource
    UNION ALL
    SELECT shard, customerid, 'team_conversations', fstotalu FROM resource_stat WHERE kind = 'conversation'
)
SELECT shard, customerid, workload, count(*)::BIGINT AS objects, coalesce(sum(b), 0) / 1073741824.0 AS storage_gib
FROM src WHERE workload IS NOT NULL AND customerid IS NOT NULL
GROUP BY shard, customerid, workload

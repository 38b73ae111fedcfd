-- Devices, enabled, backed-up devices and GiB per shard and platform.
SELECT shard, cplatform, count(*)::BIGINT AS devices,
       count(CASE WHEN device_disabled = 0 THEN 1 END)::BIGINT AS enabled,
       count(CASE WHEN cloudapp_backup_initiated THEN 1 END)::BIGINT AS backup_initiated,
       coalesce(sum(fstotalu), 0) / 1073741824.0 AS storage_gib,
       coalesce(sum(total_data_usage), 0) / 1073741824.0 AS data_gib
FROM device GROUP BY shard, cplatform

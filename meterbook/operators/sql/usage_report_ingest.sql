-- Typed usage-report rows: scope flags and date from the file name, measures as decimals (junk is 0).
SELECT file_name,
       (lower(file_name) LIKE '%us0%' OR lower(file_name) LIKE '%ap1%') AS public,
       lower(file_name) LIKE '%gov%' AS gov,
       try_strptime(regexp_extract(file_name, '_(\d{4}-\d{2}-\d{2})\.csv$', 1), '%Y-%m-%d')::DATE AS report_date,
       customer_id, customer_state AS state, customer_type AS kind,
       coalesce(try_cast(licensed_users AS DECIMAL(28,6)), 0) AS licensed_users,
       coalesce(try_cast(users_with_device AS DECIMAL(28,6)), 0) AS active_users,
       coalesce(try_cast(storage_used_gb AS DECIMAL(28,6)), 0) AS storage_used_gb,
       coalesce(try_cast(s3_usage_gb AS DECIMAL(28,6)), 0) AS s3_usage_gb
FROM usage_report_row

-- Per report date, the gov deployment's report summaries added.
WITH s AS (
    SELECT file_name, try_strptime(regexp_extract(file_name, '_(\d{4}-\d{2}-\d{2})\.csv$', 1), '%Y-%m-%d')::DATE AS file_date,
           count(CASE WHEN customer_state IN ('Expiring soon', 'Active', 'Created') AND customer_type = 'Eval' THEN 1 END)::BIGINT AS eval_count,
           count(CASE WHEN customer_state IN ('Expiring soon', 'Active', 'Created') AND customer_type = 'Paid' THEN 1 END)::BIGINT AS paid_count,
           coalesce(sum(CASE WHEN customer_state IN ('Expiring soon', 'Active', 'Created') AND customer_type = 'Paid'
                        THEN coalesce(try_cast(licensed_users AS DECIMAL(28,6)), 0) END), 0)::DECIMAL(38,6) AS licensed_users,
           coalesce(sum(CASE WHEN customer_state IN ('Expiring soon', 'Active', 'Created') AND customer_type = 'Paid'
                        THEN coalesce(try_cast(users_with_device AS DECIMAL(28,6)), 0) END), 0)::DECIMAL(38,6) AS active_users,
           coalesce(sum(CASE WHEN customer_state IN ('Expiring soon', 'Active', 'Created') AND customer_type = 'Paid'
                        THEN coalesce(try_cast(storage_used_gb AS DECIMAL(28,6)), 0) END), 0)::DECIMAL(38,6) AS storage_used_gb,
           coalesce(sum(CASE WHEN customer_state IN ('Expiring soon', 'Active', 'Created') AND customer_type = 'Paid'
                        THEN coalesce(try_cast(s3_usage_gb AS DECIMAL(28,6)), 0) END), 0)::DECIMAL(38,6) AS s3_usage_gb
    FROM usage_report_row GROUP BY file_name
)
SELECT file_date, count(*)::BIGINT AS files, sum(eval_count)::BIGINT AS eval_count, sum(paid_count)::BIGINT AS paid_count,
       sum(licensed_users) AS licensed_users, sum(active_users) AS active_users,
       sum(storage_used_gb) AS storage_used_gb, sum(s3_usage_gb) AS s3_usage_gb
FROM s WHERE lower(file_name) LIKE '%gov%' GROUP BY file_date

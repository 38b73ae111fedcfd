-- The government cost matrix through 2025-06 in long form: carried history plus the new month-end.
WITH files AS (SELECT file_name, try_strptime(regexp_extract(file_name, '_(\d{4}-\d{2}-\d{2})\.csv$', 1), '%Y-%m-%d')::DATE AS file_date FROM usage_report_row GROUP BY file_name),
months AS (SELECT unnest(generate_series(DATE '2023-06-01', DATE '2025-06-01', INTERVAL 1 MONTH))::DATE AS period),
deps(deployment) AS (VALUES ('gov')),
cand AS (
    SELECT d.deployment, m.period, f.file_name, f.file_date,
           abs(datediff('day', (m.period + INTERVAL 1 MONTH)::DATE, f.file_date)) AS dd
    FROM files f JOIN deps d ON starts_with(lower(f.file_name), d.deployment || '_complete_report_') CROSS JOIN months m
    WHERE f.file_date IS NOT NULL AND abs(datediff('day', (m.period + INTERVAL 1 MONTH)::DATE, f.file_date)) <= 7
),
best AS (SELECT deployment, period, arg_min(file_date, (dd, -epoch(file_date))) AS chosen FROM cand GROUP BY deployment, period),
chosen AS (SELECT DISTINCT c.period, c.file_name FROM cand c JOIN best b ON b.deployment = c.deployment AND b.period = c.period AND c.file_date = b.chosen),
usage AS (
    SELECT c.period,
           count(CASE WHEN r.customer_state IN ('Expiring soon', 'Active', 'Created') AND r.customer_type = 'Eval' THEN 1 END) AS eval_count,
           count(CASE WHEN r.customer_state IN ('Expiring soon', 'Active', 'Created') AND r.customer_type = 'Paid' THEN 1 END) AS paid_count,
           sum(CASE WHEN r.customer_state IN ('Expiring soon', 'Active', 'Created') AND r.customer_type = 'Paid' THEN coalesce(try_cast(r.licensed_users AS DECIMAL(28,6)), 0) ELSE 0 END) AS licensed_users,
           sum(CASE WHEN r.customer_state IN ('Expiring soon', 'Active', 'Created') AND r.customer_type = 'Paid' THEN coalesce(try_cast(r.users_with_device AS DECIMAL(28,6)), 0) ELSE 0 END) AS active_users,
           sum(CASE WHEN r.customer_state IN ('Expiring soon', 'Active', 'Created') AND r.customer_type = 'Paid' THEN coalesce(try_cast(r.storage_used_gb AS DECIMAL(28,6)), 0) ELSE 0 END) AS storage_used_gb,
           sum(CASE WHEN r.customer_state IN ('Expiring soon', 'Active', 'Created') AND r.customer_type = 'Paid' THEN coalesce(try_cast(r.s3_usage_gb AS DECIMAL(28,6)), 0) ELSE 0 END) AS s3_usage_gb
    FROM chosen c JOIN usage_report_row r ON r.file_name = c.file_name GROUP BY c.period
),
cur AS (
    SELECT * EXCLUDE (rn), date_trunc('month', usage_date)::DATE AS period FROM (
        SELECT *, row_number() OVER (PARTITION BY line_item_id ORDER BY bill_loaded_at DESC) AS rn FROM billing_line_item
    ) WHERE rn = 1
),
gv AS (
    SELECT period, sum(coalesce(net_amortized_cost, 0)) AS total_cost,
           sum(CASE WHEN service = 'Amazon Simple Storage Service' THEN coalesce(net_amortized_cost, 0) ELSE 0 END) AS s3_cost,
           sum(CASE WHEN service = 'Amazon DynamoDB' THEN coalesce(net_amortized_cost, 0) ELSE 0 END) AS dynamodb_cost,
           sum(CASE WHEN service = 'Amazon Elastic Compute Cloud - Compute' THEN coalesce(net_amortized_cost, 0) ELSE 0 END) AS ec2_cost,
           sum(CASE WHEN service = 'Amazon Relational Database Service' THEN coalesce(net_amortized_cost, 0) ELSE 0 END) AS rds_cost
    FROM cur WHERE linked_account = '731046285519' AND region = 'us-gov-west-1' AND record_type NOT IN ('Credit', 'Refund')
    GROUP BY period
),
hist AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY report, period, entity, metric ORDER BY updated_at DESC) AS rk
        FROM report_history WHERE report = 'gov_cost_matrix' AND period < DATE '2025-06-01'
    ) WHERE rk = 1
),
carried AS (SELECT entity, metric, arg_max(value, period) AS value FROM hist WHERE value IS NOT NULL GROUP BY entity, metric),
one AS (SELECT DATE '2025-06-01' AS period),
new_cells AS (
    SELECT o.period, m.metric, m.value FROM one o LEFT JOIN usage u ON u.period = o.period LEFT JOIN gv g ON g.period = o.period,
    LATERAL (VALUES
        ('total_cost', coalesce(g.total_cost, 0)::DECIMAL(38,6)), ('s3_cost', coalesce(g.s3_cost, 0)::DECIMAL(38,6)),
        ('dynamodb_cost', coalesce(g.dynamodb_cost, 0)::DECIMAL(38,6)), ('ec2_cost', coalesce(g.ec2_cost, 0)::DECIMAL(38,6)),
        ('rds_cost', coalesce(g.rds_cost, 0)::DECIMAL(38,6)), ('licensed_users', coalesce(u.licensed_users, 0)::DECIMAL(38,6)),
        ('active_users', coalesce(u.active_users, 0)::DECIMAL(38,6)), ('storage_used_gb', coalesce(u.storage_used_gb, 0)::DECIMAL(38,6)),
        ('s3_usage_gb', coalesce(u.s3_usage_gb, 0)::DECIMAL(38,6)),
        ('headcount_share', (SELECT value FROM carried WHERE metric = 'headcount_share')::DECIMAL(38,6))) AS m(metric, value)
),
allc AS (SELECT metric, period, value::DECIMAL(38,6) AS value FROM hist UNION ALL SELECT metric, period, value FROM new_cells)
SELECT metric, period, last_day(period) AS month_end, strftime(last_day(period), '%m/%d/%Y') AS label, value FROM allc

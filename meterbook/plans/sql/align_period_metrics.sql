-- Per month from 2023-07 to 2025-06: public and gov usage beside storage usage and total costs.
WITH files AS (SELECT file_name, try_strptime(regexp_extract(file_name, '_(\d{4}-\d{2}-\d{2})\.csv$', 1), '%Y-%m-%d')::DATE AS file_date FROM usage_report_row GROUP BY file_name),
months AS (SELECT unnest(generate_series(DATE '2023-06-01', DATE '2025-06-01', INTERVAL 1 MONTH))::DATE AS period),
deps(deployment) AS (VALUES ('us0'), ('ap1')),
cand AS (
    SELECT d.deployment, m.period, f.file_name, f.file_date,
           abs(datediff('day', (m.period + INTERVAL 1 MONTH)::DATE, f.file_date)) AS dd
    FROM files f JOIN deps d ON starts_with(lower(f.file_name), d.deployment || '_complete_report_') CROSS JOIN months m
    WHERE f.file_date IS NOT NULL AND abs(datediff('day', (m.period + INTERVAL 1 MONTH)::DATE, f.file_date)) <= 7
),
best AS (SELECT deployment, period, arg_min(file_date, (dd, -epoch(file_date))) AS chosen FROM cand GROUP BY deployment, period),
chosen AS (SELECT DISTINCT c.period, c.file_name FROM cand c JOIN best b ON b.deployment = c.deployment AND b.period = c.period AND c.file_date = b.chosen),
pusage AS (
    SELECT c.period,
           count(CASE WHEN r.customer_state IN ('Expiring soon', 'Active', 'Created') AND r.customer_type = 'Eval' THEN 1 END) AS eval_count,
           count(CASE WHEN r.customer_state IN ('Expiring soon', 'Active', 'Created') AND r.customer_type = 'Paid' THEN 1 END) AS paid_count,
           sum(CASE WHEN r.customer_state IN ('Expiring soon', 'Active', 'Created') AND r.customer_type = 'Paid' THEN coalesce(try_cast(r.licensed_users AS DECIMAL(28,6)), 0) ELSE 0 END) AS licensed_users,
           sum(CASE WHEN r.customer_state IN ('Expiring soon', 'Active', 'Created') AND r.customer_type = 'Paid' THEN coalesce(try_cast(r.users_with_device AS DECIMAL(28,6)), 0) ELSE 0 END) AS active_users,
           sum(CASE WHEN r.customer_state IN ('Expiring soon', 'Active', 'Created') AND r.customer_type = 'Paid' THEN coalesce(try_cast(r.storage_used_gb AS DECIMAL(28,6)), 0) ELSE 0 END) AS storage_used_gb,
           sum(CASE WHEN r.customer_state IN ('Expiring soon', 'Active', 'Created') AND r.customer_type = 'Paid' THEN coalesce(try_cast(r.s3_usage_gb AS DECIMAL(28,6)), 0) ELSE 0 END) AS s3_usage_gb
    FROM chosen c JOIN usage_report_row r ON r.file_name = c.file_name GROUP BY c.period
),
gfiles AS (SELECT file_name, try_strptime(regexp_extract(file_name, '_(\d{4}-\d{2}-\d{2})\.csv$', 1), '%Y-%m-%d')::DATE AS file_date FROM usage_report_row GROUP BY file_name),
gmonths AS (SELECT unnest(generate_series(DATE '2023-06-01', DATE '2025-06-01', INTERVAL 1 MONTH))::DATE AS period),
gdeps(deployment) AS (VALUES ('gov')),
gcand AS (
    SELECT d.deployment, m.period, f.file_name, f.file_date,
           abs(datediff('day', (m.period + INTERVAL 1 MONTH)::DATE, f.file_date)) AS dd
    FROM gfiles f JOIN gdeps d ON starts_with(lower(f.file_name), d.deployment || '_complete_report_') CROSS JOIN gmonths m
    WHERE f.file_date IS NOT NULL AND abs(datediff('day', (m.period + INTERVAL 1 MONTH)::DATE, f.file_date)) <= 7
),
gbest AS (SELECT deployment, period, arg_min(file_date, (dd, -epoch(file_date))) AS chosen FROM gcand GROUP BY deployment, period),
gchosen AS (SELECT DISTINCT c.period, c.file_name FROM gcand c JOIN gbest b ON b.deployment = c.deployment AND b.period = c.period AND c.file_date = b.chosen),
gusage AS (
    SELECT c.period,
           count(CASE WHEN r.customer_state IN ('Expiring soon', 'Active', 'Created') AND r.customer_type = 'Eval' THEN 1 END) AS eval_count,
           count(CASE WHEN r.customer_state IN ('Expiring soon', 'Active', 'Created') AND r.customer_type = 'Paid' THEN 1 END) AS paid_count,
           sum(CASE WHEN r.customer_state IN ('Expiring soon', 'Active', 'Created') AND r.customer_type = 'Paid' THEN coalesce(try_cast(r.licensed_users AS DECIMAL(28,6)), 0) ELSE 0 END) AS licensed_users,
           sum(CASE WHEN r.customer_state IN ('Expiring soon', 'Active', 'Created') AND r.customer_type = 'Paid' THEN coalesce(try_cast(r.users_with_device AS DECIMAL(28,6)), 0) ELSE 0 END) AS active_users,
           sum(CASE WHEN r.customer_state IN ('Expiring soon', 'Active', 'Created') AND r.customer_type = 'Paid' THEN coalesce(try_cast(r.storage_used_gb AS DECIMAL(28,6)), 0) ELSE 0 END) AS storage_used_gb,
           sum(CASE WHEN r.customer_state IN ('Expiring soon', 'Active', 'Created') AND r.customer_type = 'Paid' THEN coalesce(try_cast(r.s3_usage_gb AS DECIMAL(28,6)), 0) ELSE 0 END) AS s3_usage_gb
    FROM gchosen c JOIN usage_report_row r ON r.file_name = c.file_name GROUP BY c.period
),
cur AS (
    SELECT * EXCLUDE (rn), date_trunc('month', usage_date)::DATE AS period FROM (
        SELECT *, row_number() OVER (PARTITION BY line_item_id ORDER BY bill_loaded_at DESC) AS rn FROM billing_line_item
    ) WHERE rn = 1
),
std AS (
    SELECT period, sum(q) AS standard_storage_usage FROM (
        SELECT period, tags['app:service'] AS t, sum(usage_quantity) AS q FROM cur
        WHERE linked_account IN ('731046285527', '731046285535', '731046285543') AND (region IS NULL OR region <> 'us-gov-west-1')
          AND service = 'Amazon Simple Storage Service' AND tags['app:service'] = 'storage'
          AND usage_type_group IN ('S3: Storage - Standard', 'S3: Storage - Standard Infrequent Access')
          AND record_type NOT IN ('Credit', 'Refund')
        GROUP BY period, tags['app:service'] HAVING sum(usage_quantity) > 0) GROUP BY period
),
gir AS (
    SELECT period, sum(q) AS archive_storage_usage FROM (
        SELECT period, tags['app:service'] AS t, sum(usage_quantity) AS q FROM cur
        WHERE linked_account IN ('731046285527', '731046285535', '731046285543') AND (region IS NULL OR region <> 'us-gov-west-1')
          AND service = 'Amazon Simple Storage Service' AND operation = 'GlacierInstantRetrievalStorage'
          AND record_type NOT IN ('Credit', 'Refund') AND usage_type IN ('AFS1-TimedStorage-GIR-ByteHrs', 'APE1-TimedStorage-GIR-ByteHrs', 'APN1-TimedStorage-GIR-ByteHrs', 'APN2-TimedStorage-GIR-ByteHrs',
        'APS1-TimedStorage-GIR-ByteHrs', 'APS2-TimedStorage-GIR-ByteHrs', 'APS3-TimedStorage-GIR-ByteHrs', 'CAN1-TimedStorage-GIR-ByteHrs',
        'EU-TimedStorage-GIR-ByteHrs', 'EUC1-TimedStorage-GIR-ByteHrs', 'EUN1-TimedStorage-GIR-ByteHrs', 'EUW2-TimedStorage-GIR-ByteHrs',
        'EUW3-TimedStorage-GIR-ByteHrs', 'SAE1-TimedStorage-GIR-ByteHrs', 'TimedStorage-GIR-ByteHrs', 'TimedStorage-GIR-SmObjects',
        'UGW1-TimedStorage-GIR-ByteHrs', 'USE2-TimedStorage-GIR-ByteHrs', 'USE2-TimedStorage-GIR-SmObjects', 'USW1-TimedStorage-GIR-ByteHrs',
        'USW2-TimedStorage-GIR-ByteHrs')
        GROUP BY period, tags['app:service'] HAVING sum(usage_quantity) > 0) GROUP BY period
),
pub AS (
    SELECT period,
           sum(CASE WHEN service <> 'AWS Support (Enterprise)' THEN coalesce(net_amortized_cost, 0) ELSE 0 END) AS total_cost,
           sum(CASE WHEN service = 'Amazon Simple Storage Service' THEN coalesce(net_amortized_cost, 0) ELSE 0 END) AS s3_cost,
           sum(CASE WHEN service = 'Amazon DynamoDB' THEN coalesce(net_amortized_cost, 0) ELSE 0 END) AS dynamodb_cost,
           sum(CASE WHEN service = 'Amazon Elastic Compute Cloud - Compute' THEN coalesce(net_amortized_cost, 0) ELSE 0 END) AS ec2_cost
    FROM cur WHERE linked_account IN ('731046285519', '731046285527', '731046285535') AND (region IS NULL OR region <> 'us-gov-west-1')
      AND record_type NOT IN ('Credit', 'Refund', 'Support_fee', 'Upfront_reservation_fee')
    GROUP BY period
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
cal AS (SELECT unnest(generate_series(DATE '2023-07-01', DATE '2025-06-01', INTERVAL 1 MONTH))::DATE AS period)
SELECT c.period, pu.licensed_users::DECIMAL(38,6) AS public_licensed_users, pu.s3_usage_gb::DECIMAL(38,6) AS public_s3_usage_gb,
       gu.licensed_users::DECIMAL(38,6) AS gov_licensed_users, gu.s3_usage_gb::DECIMAL(38,6) AS gov_s3_usage_gb,
       s.standard_storage_usage::DECIMAL(38,6) AS standard_storage_usage, g.archive_storage_usage::DECIMAL(38,6) AS archive_storage_usage,
       p.total_cost::DECIMAL(38,6) AS public_total_cost, v.total_cost::DECIMAL(38,6) AS gov_total_cost
FROM cal c LEFT JOIN pusage pu ON pu.period = c.period LEFT JOIN gusage gu ON gu.period = c.period
LEFT JOIN std s ON s.period = c.period LEFT JOIN gir g ON g.period = c.period
LEFT JOIN pub p ON p.period = c.period LEFT JOIN gv v ON v.period = c.period

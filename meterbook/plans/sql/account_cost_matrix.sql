-- The per-account cost matrix through 2025-06 in long form: five costs and the carried budget per account.
WITH cur AS (
    SELECT * EXCLUDE (rn), date_trunc('month', usage_date)::DATE AS period FROM (
        SELECT *, row_number() OVER (PARTITION BY line_item_id ORDER BY bill_loaded_at DESC) AS rn FROM billing_line_item
    ) WHERE rn = 1
),
accounts(linked_account) AS (VALUES ('731046285551'), ('731046285568')),
s AS (
    SELECT linked_account, service, coalesce(net_amortized_cost, 0) AS c FROM cur
    WHERE period = DATE '2025-06-01' AND record_type NOT IN ('Credit', 'Refund', 'Enterprise Discount Program Discount')
),
costs AS (
    SELECT a.linked_account,
           coalesce(sum(s.c), 0) AS total_cost,
           coalesce(sum(CASE WHEN s.service = 'Amazon DynamoDB' THEN s.c END), 0) AS dynamodb_cost,
           coalesce(sum(CASE WHEN s.service = 'Amazon Elastic Compute Cloud - Compute' THEN s.c END), 0) AS ec2_cost,
           coalesce(sum(CASE WHEN s.service = 'Amazon Relational Database Service' THEN s.c END), 0) AS rds_cost,
           coalesce(sum(CASE WHEN s.service = 'Amazon Simple Storage Service' THEN s.c END), 0) AS s3_cost
    FROM accounts a LEFT JOIN s ON s.linked_account = a.linked_account GROUP BY a.linked_account
),
hist AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY report, period, entity, metric ORDER BY updated_at DESC) AS rk
        FROM report_history WHERE report = 'account_cost_matrix' AND period < DATE '2025-06-01'
    ) WHERE rk = 1
),
carried AS (SELECT entity, metric, arg_max(value, period) AS value FROM hist WHERE value IS NOT NULL GROUP BY entity, metric),
new_cells AS (
    SELECT c.linked_account, m.metric, DATE '2025-06-01' AS period, m.value FROM costs c,
    LATERAL (VALUES ('total_cost', c.total_cost::DECIMAL(38,6)), ('dynamodb_cost', c.dynamodb_cost::DECIMAL(38,6)), ('ec2_cost', c.ec2_cost::DECIMAL(38,6)),
                    ('rds_cost', c.rds_cost::DECIMAL(38,6)), ('s3_cost', c.s3_cost::DECIMAL(38,6)),
                    ('budget', (SELECT value FROM carried k WHERE k.metric = 'budget' AND k.entity = c.linked_account)::DECIMAL(38,6))) AS m(metric, value)
),
allc AS (
    SELECT entity AS linked_account, metric, period, value::DECIMAL(38,6) AS value FROM hist WHERE entity IN (SELECT linked_account FROM accounts)
    UNION ALL SELECT * FROM new_cells
)
SELECT linked_account, metric, period, last_day(period) AS month_end, value FROM allc

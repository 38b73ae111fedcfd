-- Monthly cost of each reported account in any region: total plus DynamoDB, EC2, RDS and S3.
WITH cur AS (
    SELECT * EXCLUDE (rn), date_trunc('month', usage_date)::DATE AS period FROM (
        SELECT *, row_number() OVER (PARTITION BY line_item_id ORDER BY bill_loaded_at DESC) AS rn FROM billing_line_item
    ) WHERE rn = 1
),
months AS (SELECT DISTINCT period FROM cur),
accounts(linked_account) AS (VALUES ('731046285551'), ('731046285568')),
s AS (
    SELECT period, linked_account, service, coalesce(net_amortized_cost, 0) AS c FROM cur
    WHERE record_type NOT IN ('Credit', 'Refund', 'Enterprise Discount Program Discount')
)
SELECT a.linked_account, m.period,
       coalesce(sum(s.c), 0)::DECIMAL(38,6) AS total_cost,
       coalesce(sum(CASE WHEN s.service = 'Amazon DynamoDB' THEN s.c END), 0)::DECIMAL(38,6) AS dynamodb_cost,
       coalesce(sum(CASE WHEN s.service = 'Amazon Elastic Compute Cloud - Compute' THEN s.c END), 0)::DECIMAL(38,6) AS ec2_cost,
       coalesce(sum(CASE WHEN s.service = 'Amazon Relational Database Service' THEN s.c END), 0)::DECIMAL(38,6) AS rds_cost,
       coalesce(sum(CASE WHEN s.service = 'Amazon Simple Storage Service' THEN s.c END), 0)::DECIMAL(38,6) AS s3_cost
FROM months m CROSS JOIN accounts a
LEFT JOIN s ON s.period = m.period AND s.linked_account = a.linked_account
GROUP BY a.linked_account, m.period

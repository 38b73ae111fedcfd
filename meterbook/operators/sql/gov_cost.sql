-- Monthly government cost: total with support, plus S3, DynamoDB, EC2 and RDS.
WITH cur AS (
    SELECT * EXCLUDE (rn), date_trunc('month', usage_date)::DATE AS period FROM (
        SELECT *, row_number() OVER (PARTITION BY line_item_id ORDER BY bill_loaded_at DESC) AS rn FROM billing_line_item
    ) WHERE rn = 1
),
months AS (SELECT DISTINCT period FROM cur),
s AS (
    SELECT period, service, coalesce(net_amortized_cost, 0) AS c FROM cur
    WHERE linked_account = '731046285519' AND region = 'us-gov-west-1' AND record_type NOT IN ('Credit', 'Refund')
)
SELECT m.period,
       coalesce(sum(s.c), 0)::DECIMAL(38,6) AS total_cost,
       coalesce(sum(CASE WHEN s.service = 'Amazon Simple Storage Service' THEN s.c END), 0)::DECIMAL(38,6) AS s3_cost,
       coalesce(sum(CASE WHEN s.service = 'Amazon DynamoDB' THEN s.c END), 0)::DECIMAL(38,6) AS dynamodb_cost,
       coalesce(sum(CASE WHEN s.service = 'Amazon Elastic Compute Cloud - Compute' THEN s.c END), 0)::DECIMAL(38,6) AS ec2_cost,
       coalesce(sum(CASE WHEN s.service = 'Amazon Relational Database Service' THEN s.c END), 0)::DECIMAL(38,6) AS rds_cost
FROM months m LEFT JOIN s ON s.period = m.period GROUP BY m.period

-- Every published billing cell beside what current billing lines give for its month, and the difference.
WITH cells AS (
    SELECT report, period, entity, metric, value FROM (
        SELECT *, row_number() OVER (PARTITION BY report, period, entity, metric ORDER BY updated_at DESC) AS rn FROM report_history
    ) WHERE rn = 1
),
cur AS (
    SELECT *, date_trunc('month', usage_date)::DATE AS month, tags['app:service'] AS tag, coalesce(net_amortized_cost, 0) AS cost FROM (
        SELECT *, row_number() OVER (PARTITION BY line_item_id ORDER BY bill_loaded_at DESC) AS rn FROM billing_line_item
    ) WHERE rn = 1 AND record_type NOT IN ('Credit', 'Refund')
),
buckets(metric, service) AS (VALUES
    ('s3_cost', 'Amazon Simple Storage Service'), ('dynamodb_cost', 'Amazon DynamoDB'),
    ('ec2_cost', 'Amazon Elastic Compute Cloud - Compute'), ('rds_cost', 'Amazon Relational Database Service')
),
costs AS (
    SELECT 'public' AS scope, NULL AS entity, * FROM cur
    WHERE linked_account IN ('731046285519', '731046285527', '731046285535') AND region IS DISTINCT FROM 'us-gov-west-1'
      AND record_type NOT IN ('Support_fee', 'Upfront_reservation_fee')
    UNION ALL SELECT 'gov', NULL, * FROM cur WHERE linked_account = '731046285519' AND region = 'us-gov-west-1'
    UNION ALL SELECT 'account', linked_account, * FROM cur
    WHERE linked_account IN ('731046285551', '731046285568') AND record_type <> 'Enterprise Discount Program Discount'
),
scopes(report, scope) AS (VALUES ('public_ledger', 'public'), ('gov_ledger', 'gov'), ('gov_cost_matrix', 'gov'), ('account_cost_matrix', 'account')),
storage AS (
    SELECT month, 'standard_storage_usage' AS metric, tag, sum(usage_quantity) AS used FROM cur
    WHERE linked_account IN ('731046285527', '731046285535', '731046285543') AND region IS DISTINCT FROM 'us-gov-west-1'
      AND service = 'Amazon Simple Storage Service' AND tag = 'storage'
      AND usage_type_group IN ('S3: Storage - Standard', 'S3: Storage - Standard Infrequent Access') GROUP BY month, tag
    UNION ALL
    SELECT month, 'archive_storage_usage', tag, sum(usage_quantity) FROM cur
    WHERE linked_account IN ('731046285527', '731046285535', '731046285543') AND region IS DISTINCT FROM 'us-gov-west-1'
      AND service = 'Amazon Simple Storage Service' AND operation = 'GlacierInstantRetrievalStorage'
      AND (regexp_full_match(usage_type, '((AF|AP|CA|EU|SA|UG|US)[A-Z]*[0-9]-|EU-)?TimedStorage-GIR-ByteHrs')
           OR usage_type IN ('TimedStorage-GIR-SmObjects', 'USE2-TimedStorage-GIR-SmObjects')) GROUP BY month, tag
),
now AS (
    SELECT s.report, c.month, c.entity, 'total_cost' AS metric, sum(c.cost) AS v FROM costs c JOIN scopes s USING (scope)
    WHERE c.scope <> 'public' OR c.service <> 'AWS Support (Enterprise)' GROUP BY ALL
    UNION ALL SELECT s.report, c.month, c.entity, b.metric, sum(c.cost) FROM costs c JOIN scopes s USING (scope) JOIN buckets b USING (service) GROUP BY ALL
    UNION ALL SELECT 'public_ledger', month, NULL, metric, sum(used) FROM storage WHERE used > 0 GROUP BY ALL
)
SELECT p.report, p.period, p.entity, p.metric, p.value::DECIMAL(38,6) AS published_value, coalesce(n.v, 0)::DECIMAL(38,6) AS current_value,
       (coalesce(n.v, 0) - coalesce(p.value, 0))::DECIMAL(38,6) AS adjustment
FROM cells p LEFT JOIN now n ON n.report = p.report AND n.month = p.period AND n.entity IS NOT DISTINCT FROM p.entity AND n.metric = p.metric
WHERE p.metric IN ('total_cost', 's3_cost', 'dynamodb_cost', 'ec2_cost')
      AND (p.entity IS NULL AND p.report IN ('public_ledger', 'gov_ledger', 'gov_cost_matrix') OR p.report = 'account_cost_matrix' AND p.entity IN ('731046285551', '731046285568'))
   OR p.metric = 'rds_cost' AND (p.report = 'gov_cost_matrix' AND p.entity IS NULL OR p.report = 'account_cost_matrix' AND p.entity IN ('731046285551', '731046285568'))
   OR p.report = 'public_ledger' AND p.entity IS NULL AND p.metric IN ('standard_storage_usage', 'archive_storage_usage')

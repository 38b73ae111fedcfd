-- Monthly cost, usage and line count per account, region and service over current lines.
WITH cur AS (
    SELECT * EXCLUDE (rn), date_trunc('month', usage_date)::DATE AS period FROM (
        SELECT *, row_number() OVER (PARTITION BY line_item_id ORDER BY bill_loaded_at DESC) AS rn FROM billing_line_item
    ) WHERE rn = 1
)
SELECT period, linked_account, region, service,
       sum(coalesce(net_amortized_cost, 0))::DECIMAL(38,6) AS cost, sum(usage_quantity) AS usage_quantity, count(*)::BIGINT AS lines
FROM cur WHERE record_type NOT IN ('Credit', 'Refund')
GROUP BY period, linked_account, region, service

-- Per scope, month and service: the cost change by usage, price, and items that started or ended.
WITH cur AS (
    SELECT *, date_trunc('month', usage_date)::DATE AS period FROM (
        SELECT *, row_number() OVER (PARTITION BY line_item_id ORDER BY bill_loaded_at DESC) AS rn FROM billing_line_item) WHERE rn = 1
),
scoped AS (
    SELECT 'public' AS scope, * FROM cur WHERE linked_account IN ('731046285519', '731046285527', '731046285535') AND region IS DISTINCT FROM 'us-gov-west-1'
      AND record_type NOT IN ('Credit', 'Refund', 'Support_fee', 'Upfront_reservation_fee') AND service <> 'AWS Support (Enterprise)'
    UNION ALL SELECT 'gov', * FROM cur WHERE linked_account = '731046285519' AND region = 'us-gov-west-1' AND record_type NOT IN ('Credit', 'Refund')
),
used AS (
    SELECT scope, period, service, linked_account, coalesce(region, '') AS region, usage_type, sum(usage_quantity) AS q, sum(coalesce(net_amortized_cost, 0)) AS c
    FROM scoped GROUP BY ALL
),
pairs AS (
    SELECT scope, period, service, coalesce(a.q, 0) AS q, coalesce(a.c, 0) AS c, coalesce(b.q, 0) AS q0, coalesce(b.c, 0) AS c0
    FROM used a FULL JOIN (SELECT * REPLACE ((period + INTERVAL 1 MONTH)::DATE AS period) FROM used) b USING (scope, period, service, linked_account, region, usage_type)
)
SELECT scope, period, service, sum(c0)::DECIMAL(38,6) AS previous_cost, sum(c)::DECIMAL(38,6) AS cost,
       round(coalesce(sum((q::DOUBLE - q0::DOUBLE) * c0::DOUBLE / q0::DOUBLE) FILTER (q > 0 AND q0 > 0), 0), 2) AS usage_effect,
       round(coalesce(sum(c::DOUBLE - q::DOUBLE * c0::DOUBLE / q0::DOUBLE) FILTER (q > 0 AND q0 > 0), 0), 2) AS price_effect,
       coalesce(sum(c - c0) FILTER (NOT (q > 0 AND q0 > 0)), 0)::DECIMAL(38,6) AS other_effect
FROM pairs WHERE period > (SELECT min(period) FROM cur) AND period <= (SELECT max(period) FROM cur) GROUP BY scope, period, service

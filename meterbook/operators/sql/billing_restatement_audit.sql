-- Per usage month: lines, restated and re-delivered lines, cost moved by restatements, late lines.
WITH v AS (
    SELECT line_item_id, bill_loaded_at, count(*) AS copies, any_value(usage_date) AS usage_date,
           any_value(coalesce(net_amortized_cost, 0)) AS cost
    FROM billing_line_item GROUP BY line_item_id, bill_loaded_at
),
l AS (
    SELECT line_item_id, count(*) AS versions, sum(copies) AS copies,
           arg_min(cost, bill_loaded_at) AS first_cost, arg_max(cost, bill_loaded_at) AS current_cost,
           arg_max(usage_date, bill_loaded_at) AS usage_date, max(bill_loaded_at) AS loaded_at
    FROM v GROUP BY line_item_id
)
SELECT date_trunc('month', usage_date)::DATE AS period, count(*)::BIGINT AS lines,
       sum(CASE WHEN versions > 1 THEN 1 ELSE 0 END)::BIGINT AS restated,
       sum(CASE WHEN copies > versions THEN 1 ELSE 0 END)::BIGINT AS redelivered,
       coalesce(sum(CASE WHEN versions > 1 THEN current_cost - first_cost END), 0)::DECIMAL(38,6) AS cost_delta,
       sum(CASE WHEN loaded_at >= (date_trunc('month', usage_date) + INTERVAL 1 MONTH + INTERVAL 7 DAY) THEN 1 ELSE 0 END)::BIGINT AS late
FROM l GROUP BY 1

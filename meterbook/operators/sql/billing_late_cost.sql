-- Per usage month and account: cost of current lines and the part loaded on or after the 8th of the next month.
WITH cur AS (
    SELECT *, date_trunc('month', usage_date)::DATE AS period FROM (
        SELECT *, row_number() OVER (PARTITION BY line_item_id ORDER BY bill_loaded_at DESC) AS rn FROM billing_line_item
    ) WHERE rn = 1
),
t AS (
    SELECT period, linked_account,
           sum(coalesce(net_amortized_cost, 0))::DECIMAL(38,6) AS cost,
           coalesce(sum(CASE WHEN bill_loaded_at >= period + INTERVAL 1 MONTH + INTERVAL 7 DAY THEN coalesce(net_amortized_cost, 0) END), 0)::DECIMAL(38,6) AS late_cost,
           count(*)::BIGINT AS lines,
           sum(CASE WHEN bill_loaded_at >= period + INTERVAL 1 MONTH + INTERVAL 7 DAY THEN 1 ELSE 0 END)::BIGINT AS late_lines
    FROM cur WHERE record_type NOT IN ('Credit', 'Refund') GROUP BY period, linked_account
)
SELECT *, CASE WHEN cost <> 0 THEN late_cost::DOUBLE / cost::DOUBLE END AS late_share FROM t

-- Month-over-month change of every published workload scorecard cell.
WITH cur AS (
    SELECT entity, metric, period, value FROM (
        SELECT *, row_number() OVER (PARTITION BY report, period, entity, metric ORDER BY updated_at DESC) AS rk
        FROM report_history WHERE report = 'workload_scorecard'
    ) WHERE rk = 1
)
SELECT c.entity, c.metric, c.period, c.value, p.value AS previous_value,
       (c.value - p.value)::DECIMAL(38,6) AS change,
       CASE WHEN p.value <> 0 THEN (c.value - p.value)::DOUBLE / p.value::DOUBLE END AS change_pct
FROM cur c LEFT JOIN cur p ON p.entity IS NOT DISTINCT FROM c.entity AND p.metric = c.metric
     AND p.period = (c.period - INTERVAL 1 MONTH)::DATE

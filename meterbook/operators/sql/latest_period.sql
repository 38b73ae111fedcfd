-- Per report: the last period, its cells, how many hold a value, and the next period.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY report, period, entity, metric ORDER BY updated_at DESC) AS rk
        FROM report_history
    ) WHERE rk = 1
),
last AS (SELECT report, max(period) AS last_period FROM cur GROUP BY report)
SELECT l.report, l.last_period, count(*)::BIGINT AS cells, count(c.value)::BIGINT AS filled,
       (l.last_period + INTERVAL 1 MONTH)::DATE AS next_period
FROM last l JOIN cur c ON c.report = l.report AND c.period = l.last_period
GROUP BY l.report, l.last_period

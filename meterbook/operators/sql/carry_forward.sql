-- Every series for every month from its report's first period to 2025-06-01, gaps filled from earlier months.
WITH cur AS (
    SELECT report, period, entity, metric, value FROM (
        SELECT *, row_number() OVER (PARTITION BY report, period, entity, metric ORDER BY updated_at DESC) AS rk
        FROM report_history WHERE period <= DATE '2025-06-01'
    ) WHERE rk = 1
),
firsts AS (SELECT report, min(period) AS first_period FROM cur GROUP BY report),
series AS (SELECT DISTINCT c.report, c.entity, c.metric, f.first_period FROM cur c JOIN firsts f USING (report)),
cal AS (
    SELECT report, entity, metric,
           unnest(generate_series(first_period, DATE '2025-06-01', INTERVAL 1 MONTH))::DATE AS period
    FROM series
),
j AS (
    SELECT cal.report, cal.entity, cal.metric, cal.period, c.value AS own
    FROM cal LEFT JOIN cur c ON c.report = cal.report AND c.entity IS NOT DISTINCT FROM cal.entity
         AND c.metric = cal.metric AND c.period = cal.period
),
f AS (
    SELECT *, last_value(own IGNORE NULLS) OVER (PARTITION BY report, entity, metric ORDER BY period
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
    FROM j
)
SELECT report, entity, metric, period, filled AS value, (own IS NULL AND filled IS NOT NULL) AS carried FROM f

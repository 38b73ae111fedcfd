-- The latest correction of every report cell.
SELECT report, period, entity, metric, value, updated_at::TIMESTAMP AS updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY report, period, entity, metric ORDER BY updated_at DESC) AS rk
    FROM report_history
) WHERE rk = 1

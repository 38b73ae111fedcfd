-- Per deployment and month, the report files dated nearest the next month's start (at most 7 days away).
WITH files AS (
    SELECT file_name, count(*) AS rows, try_strptime(regexp_extract(file_name, '_(\d{4}-\d{2}-\d{2})\.csv$', 1), '%Y-%m-%d')::DATE AS file_date FROM usage_report_row GROUP BY file_name
),
months AS (SELECT unnest(generate_series(DATE '2023-06-01', DATE '2025-06-01', INTERVAL 1 MONTH))::DATE AS period),
deps(deployment) AS (VALUES ('us0'), ('ap1'), ('gov')),
cand AS (
    SELECT d.deployment, m.period, f.file_name, f.file_date, f.rows,
           abs(datediff('day', (m.period + INTERVAL 1 MONTH)::DATE, f.file_date)) AS day_distance
    FROM files f JOIN deps d ON starts_with(lower(f.file_name), d.deployment || '_complete_report_')
    CROSS JOIN months m
    WHERE f.file_date IS NOT NULL
      AND abs(datediff('day', (m.period + INTERVAL 1 MONTH)::DATE, f.file_date)) <= 7
),
best AS (
    SELECT deployment, period, arg_min(file_date, (day_distance, -epoch(file_date))) AS chosen
    FROM cand GROUP BY deployment, period
)
SELECT c.deployment, c.period, c.file_name, c.file_date, c.day_distance::INTEGER AS day_distance, c.rows::BIGINT AS rows
FROM cand c JOIN best b ON b.deployment = c.deployment AND b.period = c.period AND c.file_date = b.chosen

-- Per tenant: the paid users of its newest usage report beside the endpoint seats of its live licences.
WITH links AS (
    SELECT customer_id, shard, tenant_id FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY linked_at DESC) AS rn FROM report_customer
    ) WHERE rn = 1 AND shard IS NOT NULL AND tenant_id IS NOT NULL
),
dated AS (
    SELECT l.shard, l.tenant_id AS customerid, try_strptime(regexp_extract(r.file_name, '_(\d{4}-\d{2}-\d{2})\.csv$', 1), '%Y-%m-%d')::DATE AS report_date,
           r.customer_state IN ('Expiring soon', 'Active', 'Created') AND r.customer_type = 'Paid' AS paid,
           coalesce(try_cast(r.licensed_users AS DECIMAL(28,6)), 0) AS licensed, coalesce(try_cast(r.users_with_device AS DECIMAL(28,6)), 0) AS active
    FROM usage_report_row r JOIN links l USING (customer_id)
),
newest AS (
    SELECT shard, customerid, report_date, coalesce(sum(licensed) FILTER (paid), 0) AS reported_users, coalesce(sum(active) FILTER (paid), 0) AS reported_active_users
    FROM dated d WHERE report_date = (SELECT max(report_date) FROM dated e WHERE e.shard = d.shard AND e.customerid = d.customerid AND e.report_date <= DATE '2025-07-01')
    GROUP BY ALL
),
held AS (
    SELECT shard, customerid, sum(total_device_users) AS seats FROM tenant_license WHERE total_device_users <> 0 AND timelimit > 1751328000 GROUP BY ALL
),
owners AS (
    SELECT u.shard, u.customerid, count(DISTINCT u.id) AS device_owners FROM app_user u JOIN held h USING (shard, customerid)
    WHERE EXISTS (SELECT 1 FROM device d WHERE d.shard = u.shard AND d.user_id = u.id AND d.cplatform IN ('win32', 'darwin', 'linux2', 'ios', 'android', 'windows8'))
    GROUP BY ALL
)
SELECT shard, customerid, report_date, reported_users::DECIMAL(38,6) AS reported_users, reported_active_users::DECIMAL(38,6) AS reported_active_users,
       coalesce(seats, 0)::BIGINT AS seats, coalesce(device_owners, 0)::BIGINT AS device_owners, (reported_users - coalesce(seats, 0))::DECIMAL(38,6) AS seat_gap
FROM newest FULL JOIN held USING (shard, customerid) LEFT JOIN owners USING (shard, customerid)

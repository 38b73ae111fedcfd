-- Each tenant's share of all backed-up bytes and that share of the 2025-06 public S3 cost.
WITH src AS (
    SELECT shard, customerid,
           CASE WHEN cplatform IN ('win32', 'darwin', 'linux2', 'ios', 'android', 'windows8') THEN total_data_usage ELSE fstotalu END AS b
    FROM device
    WHERE cplatform IN ('Office 365 Exchange Online', 'Office 365 OneDrive', 'G Suite Gmail', 'G Suite Google Drive',
                        'win32', 'darwin', 'linux2', 'ios', 'android', 'windows8')
    UNION ALL
    SELECT shard, customerid, fstotalu FROM cloud_resource WHERE kind IN ('site', 'team', 'public_folder', 'shared_drive', 'group')
    UNION ALL
    SELECT shard, customerid, fstotalu FROM resource_stat WHERE kind = 'conversation'
),
t AS (SELECT shard, customerid, coalesce(sum(b), 0) AS b FROM src WHERE customerid IS NOT NULL GROUP BY shard, customerid),
cur AS (
    SELECT *, date_trunc('month', usage_date)::DATE AS period FROM (
        SELECT *, row_number() OVER (PARTITION BY line_item_id ORDER BY bill_loaded_at DESC) AS rn FROM billing_line_item
    ) WHERE rn = 1
),
s3 AS (
    SELECT coalesce(sum(coalesce(net_amortized_cost, 0)), 0) AS c FROM cur
    WHERE period = DATE '2025-06-01' AND linked_account IN ('731046285519', '731046285527', '731046285535')
      AND (region IS NULL OR region <> 'us-gov-west-1')
      AND record_type NOT IN ('Credit', 'Refund', 'Support_fee', 'Upfront_reservation_fee')
      AND service = 'Amazon Simple Storage Service'
),
tot AS (SELECT sum(b) AS b FROM t)
SELECT DATE '2025-06-01' AS period, t.shard, t.customerid, t.b / 1073741824.0 AS storage_gib,
       CASE WHEN tot.b > 0 THEN t.b / tot.b ELSE 0 END AS share,
       CASE WHEN tot.b > 0 THEN s3.c * t.b / tot.b ELSE 0 END AS allocated_s3_cost
FROM t, tot, s3

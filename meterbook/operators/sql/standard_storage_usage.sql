-- Monthly standard and infrequent-access S3 usage of the storage accounts by service tag.
WITH cur AS (
    SELECT * EXCLUDE (rn), date_trunc('month', usage_date)::DATE AS period FROM (
        SELECT *, row_number() OVER (PARTITION BY line_item_id ORDER BY bill_loaded_at DESC) AS rn FROM billing_line_item
    ) WHERE rn = 1
)
SELECT period, tags['app:service'] AS tag_value, sum(usage_quantity) AS usage_quantity
FROM cur
WHERE linked_account IN ('731046285527', '731046285535', '731046285543')
  AND (region IS NULL OR region <> 'us-gov-west-1')
  AND service = 'Amazon Simple Storage Service'
  AND tags['app:service'] = 'storage'
  AND usage_type_group IN ('S3: Storage - Standard', 'S3: Storage - Standard Infrequent Access')
  AND record_type NOT IN ('Credit', 'Refund')
GROUP BY period, tags['app:service']
HAVING sum(usage_quantity) > 0

-- Per month, the archive usage group with the greatest tag value (null first), with group count and sum.
WITH cur AS (
    SELECT * EXCLUDE (rn), date_trunc('month', usage_date)::DATE AS period FROM (
        SELECT *, row_number() OVER (PARTITION BY line_item_id ORDER BY bill_loaded_at DESC) AS rn FROM billing_line_item
    ) WHERE rn = 1
),
g AS (
    SELECT period, tags['app:service'] AS tag_value, sum(usage_quantity) AS usage_quantity
    FROM cur
    WHERE linked_account IN ('731046285527', '731046285535', '731046285543')
      AND (region IS NULL OR region <> 'us-gov-west-1')
      AND service = 'Amazon Simple Storage Service'
      AND operation = 'GlacierInstantRetrievalStorage'
      AND record_type NOT IN ('Credit', 'Refund')
      AND usage_type IN ('AFS1-TimedStorage-GIR-ByteHrs', 'APE1-TimedStorage-GIR-ByteHrs', 'APN1-TimedStorage-GIR-ByteHrs', 'APN2-TimedStorage-GIR-ByteHrs',
    'APS1-TimedStorage-GIR-ByteHrs', 'APS2-TimedStorage-GIR-ByteHrs', 'APS3-TimedStorage-GIR-ByteHrs', 'CAN1-TimedStorage-GIR-ByteHrs',
    'EU-TimedStorage-GIR-ByteHrs', 'EUC1-TimedStorage-GIR-ByteHrs', 'EUN1-TimedStorage-GIR-ByteHrs', 'EUW2-TimedStorage-GIR-ByteHrs',
    'EUW3-TimedStorage-GIR-ByteHrs', 'SAE1-TimedStorage-GIR-ByteHrs', 'TimedStorage-GIR-ByteHrs', 'TimedStorage-GIR-SmObjects',
    'UGW1-TimedStorage-GIR-ByteHrs', 'USE2-TimedStorage-GIR-ByteHrs', 'USE2-TimedStorage-GIR-SmObjects', 'USW1-TimedStorage-GIR-ByteHrs',
    'USW2-TimedStorage-GIR-ByteHrs')
    GROUP BY period, tags['app:service']
    HAVING sum(usage_quantity) > 0
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY period ORDER BY tag_value DESC NULLS LAST) AS rk,
           count(*) OVER (PARTITION BY period) AS groups, sum(usage_quantity) OVER (PARTITION BY period) AS total_usage
    FROM g
)
SELECT period, tag_value, usage_quantity, groups::BIGINT AS groups, total_usage FROM r WHERE rk = 1

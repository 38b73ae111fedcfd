-- GiB of group metadata, planner and gmb stats per shard, unfiltered.
WITH shards(shard) AS (VALUES ('us0'), ('ap1')),
per AS (
    SELECT h.shard,
           coalesce(sum(CASE WHEN s.kind = 'group_metadata' THEN s.fstotalu END), 0) AS gm,
           coalesce(sum(CASE WHEN s.kind = 'planner' THEN s.fstotalu END), 0) AS pl,
           coalesce(sum(CASE WHEN s.kind = 'gmb' THEN s.fstotalu END), 0) AS gb
    FROM shards h LEFT JOIN resource_stat s ON s.shard = h.shard GROUP BY h.shard
),
allrows AS (SELECT shard, gm, pl, gb FROM per UNION ALL SELECT 'all', sum(gm), sum(pl), sum(gb) FROM per)
SELECT shard, gm / 1073741824.0 AS group_metadata_gib, pl / 1073741824.0 AS planner_gib, gb / 1073741824.0 AS gmb_gib,
       gm / 1073741824.0 + pl / 1073741824.0 + gb / 1073741824.0 AS storage_gib
FROM allrows

-- Configured count and GiB of all rows per resource kind and shard, no licence or enabled filter.
WITH kinds(kind) AS (VALUES ('site'), ('public_folder'), ('shared_drive'), ('team')),
shards(shard) AS (VALUES ('us0'), ('ap1')),
per AS (
    SELECT k.kind, h.shard, count(CASE WHEN r.configured = 1 THEN 1 END)::BIGINT AS active_objects,
           coalesce(sum(r.fstotalu), 0) AS b
    FROM kinds k CROSS JOIN shards h LEFT JOIN cloud_resource r ON r.kind = k.kind AND r.shard = h.shard
    GROUP BY k.kind, h.shard
)
SELECT kind, shard, active_objects, b / 1073741824.0 AS storage_gib FROM per
UNION ALL SELECT kind, 'all', sum(active_objects)::BIGINT, sum(b) / 1073741824.0 FROM per GROUP BY kind

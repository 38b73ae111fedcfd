-- Every named top-level part of every message with its decoded content, inline or stored apart.
WITH parts AS (
    SELECT id AS message_id, (g.i - 1)::INTEGER AS part_index, payload.parts[g.i] AS p
    FROM mail_message, LATERAL (SELECT unnest(range(1, len(payload.parts) + 1)) AS i) g
    WHERE payload.parts IS NOT NULL
),
named AS (
    SELECT message_id, part_index, p.filename AS filename, p.body.attachment_id AS attachment_id, p.body.data AS inline_data
    FROM parts WHERE p.filename IS NOT NULL AND p.filename <> ''
),
blobs AS (SELECT message_id, attachment_id, any_value(data) AS data FROM attachment_blob GROUP BY message_id, attachment_id),
j AS (
    SELECT n.message_id, n.part_index, n.filename, n.attachment_id, coalesce(n.inline_data, b.data) AS x
    FROM named n LEFT JOIN blobs b ON b.message_id = n.message_id AND b.attachment_id = n.attachment_id
)
SELECT message_id, part_index, filename, attachment_id, CASE WHEN x IS NULL THEN NULL ELSE try(from_base64(rpad(translate(x, '-_', '+/'), (ceil(length(x) / 4) * 4)::INTEGER, '='))) END AS content FROM j

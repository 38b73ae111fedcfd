-- The chosen mail of every deployment and month start, with its last named part's content.
WITH m AS (
    SELECT id AS message_id,
           coalesce(list_filter(payload.headers, lambda h: h.name = 'Subject')[1].value, '') AS subject,
           make_timestamp(try_cast(internal_date AS BIGINT) * 1000) AS received_at
    FROM mail_message
),
c AS (
    SELECT *, unnest([date_trunc('month', received_at)::DATE, (date_trunc('month', received_at) + INTERVAL 1 MONTH)::DATE]) AS anchor
    FROM m
    WHERE (contains(subject, 'Cloud Weekly Report') OR contains(subject, 'AP1_Cloud Weekly Report') OR contains(subject, 'GovCloud Weekly Report'))
      AND received_at IS NOT NULL
),
cand AS (
    SELECT message_id, anchor, received_at,
           CASE WHEN contains(subject, 'AP1') THEN 'ap1' WHEN contains(subject, 'GovCloud') THEN 'gov' ELSE 'us0' END AS deployment,
           CASE WHEN contains(subject, ' on ') THEN try_strptime(split_part(subject, ' on ', -1), '%d %b %Y')::DATE END AS subject_date
    FROM c
    WHERE received_at >= anchor::TIMESTAMP - INTERVAL 7 DAY AND received_at < anchor::TIMESTAMP + INTERVAL 7 DAY
),
ranked AS (
    SELECT *, abs(datediff('day', anchor, subject_date))::INTEGER AS day_distance FROM cand
    WHERE subject_date IS NOT NULL AND abs(datediff('day', anchor, subject_date)) <= 7
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY deployment, anchor ORDER BY day_distance, received_at DESC, message_id) AS rk
    FROM ranked
),
chosen AS (SELECT * FROM best WHERE rk = 1),
parts AS (
    SELECT id AS message_id, (g.i - 1)::INTEGER AS part_index, payload.parts[g.i] AS p
    FROM mail_message, LATERAL (SELECT unnest(range(1, len(payload.parts) + 1)) AS i) g
    WHERE payload.parts IS NOT NULL AND id IN (SELECT message_id FROM chosen)
),
named AS (
    SELECT message_id, part_index, p.body.attachment_id AS attachment_id, p.body.data AS inline_data
    FROM parts WHERE p.filename IS NOT NULL AND p.filename <> ''
),
last_part AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY part_index DESC) AS rk FROM named) WHERE rk = 1
),
blobs AS (SELECT message_id, attachment_id, any_value(data) AS data FROM attachment_blob GROUP BY message_id, attachment_id),
j AS (
    SELECT l.message_id, coalesce(l.inline_data, b.data) AS x
    FROM last_part l LEFT JOIN blobs b ON b.message_id = l.message_id AND b.attachment_id = l.attachment_id
)
SELECT c.deployment, c.anchor, (c.anchor - INTERVAL 1 MONTH)::DATE AS period, c.message_id,
       c.received_at::DATE AS report_date,
       c.deployment || '_Complete_Report_' || strftime(c.received_at::DATE, '%Y-%m-%d') || '.csv' AS file_name,
       CASE WHEN x IS NULL THEN NULL ELSE try(from_base64(rpad(translate(x, '-_', '+/'), (ceil(length(x) / 4) * 4)::INTEGER, '='))) END AS content
FROM chosen c JOIN j ON j.message_id = c.message_id

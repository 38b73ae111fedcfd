-- Weekly report mails received within a week of a month start, with deployment and subject date.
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
)
SELECT message_id, anchor, subject, received_at,
       CASE WHEN contains(subject, 'AP1') THEN 'ap1' WHEN contains(subject, 'GovCloud') THEN 'gov' ELSE 'us0' END AS deployment,
       CASE WHEN contains(subject, ' on ') THEN try_strptime(split_part(subject, ' on ', -1), '%d %b %Y')::DATE END AS subject_date
FROM c
WHERE received_at >= anchor::TIMESTAMP - INTERVAL 7 DAY AND received_at < anchor::TIMESTAMP + INTERVAL 7 DAY

-- Whether each notice was confirmed within an hour.
WITH notices AS (
    SELECT DISTINCT *, meta.partner_id AS partner_id FROM notice_queue
),
responses AS (
    SELECT DISTINCT *, coalesce(http_status < 400 AND error_text IS NULL, false) AS ok FROM dispatch_responses
)
SELECT n.notice_id,
    CASE bool_or(ok) WHEN true THEN 'confirmed' WHEN false THEN 'failed' ELSE 'timed_out' END AS outcome,
    count(response_id)::INT AS attempts, min(responded_at) FILTER (ok) AS confirmed_at
FROM notices n
LEFT JOIN responses r
    ON r.notice_id = n.notice_id AND responded_at BETWEEN created_at AND created_at + INTERVAL 60 MINUTE
GROUP BY n.notice_id

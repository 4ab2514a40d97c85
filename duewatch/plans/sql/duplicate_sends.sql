-- Notices with more than one successful response.
WITH notices AS (
    SELECT DISTINCT *, meta.partner_id AS partner_id FROM notice_queue
),
responses AS (
    SELECT DISTINCT *, coalesce(http_status < 400 AND error_text IS NULL, false) AS ok FROM dispatch_responses
)
SELECT notice_id, run_id, partner_id, to_addr, count(*)::INT AS sends,
    min(responded_at) AS first_sent_at, max(responded_at) AS last_sent_at
FROM notices JOIN responses USING (notice_id)
WHERE ok
GROUP BY ALL
HAVING sends > 1

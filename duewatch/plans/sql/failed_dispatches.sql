-- Notices whose every attempt failed.
WITH notices AS (
    SELECT DISTINCT *, meta.partner_id AS partner_id FROM notice_queue
),
responses AS (
    SELECT DISTINCT *, coalesce(http_status < 400 AND error_text IS NULL, false) AS ok FROM dispatch_responses
),
outcomes AS (
    SELECT notice_id, count(*)::INT AS attempts, bool_or(ok) AS ok,
        min(responded_at) AS first_at, max(responded_at) AS last_at,
        last(coalesce(error_text, 'HTTP ' || http_status, 'sem resposta') ORDER BY responded_at, response_id) AS error
    FROM responses
    GROUP BY ALL
)
SELECT notice_id, coalesce(partner_id, '???') AS partner_id, subject, attempts,
    first_at AS first_failed_at, last_at AS last_failed_at, error AS error_text
FROM notices JOIN outcomes USING (notice_id)
WHERE NOT ok

-- What to do with each unsent notice of a run that was not simulated.
WITH notices AS (
    SELECT DISTINCT *, meta.partner_id AS partner_id FROM notice_queue
),
responses AS (
    SELECT DISTINCT *, coalesce(http_status < 400 AND error_text IS NULL, false) AS ok FROM dispatch_responses
)
SELECT notice_id, run_id, partner_id,
    (SELECT count(*) FROM responses r WHERE r.notice_id = n.notice_id)::INT AS attempts,
    CASE
        WHEN subject IS NULL OR to_addr IS NULL OR NOT contains(to_addr, '@') THEN 'invalid'
        WHEN EXISTS (FROM deliveries d WHERE d.partner_id = n.partner_id AND loaded_at > created_at) THEN 'answered'
        WHEN EXISTS (
            FROM notices later
            WHERE later.partner_id = n.partner_id
                AND (later.created_at, later.notice_id) > (n.created_at, n.notice_id)
        ) THEN 'superseded'
        ELSE 'resend'
    END AS next_action
FROM notices n
WHERE notice_id NOT IN (SELECT notice_id FROM responses WHERE ok)
    AND run_id NOT IN (SELECT run_id FROM sla_runs WHERE simulate)

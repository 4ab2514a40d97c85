-- How each distinct notice is handled while real sending is off.
WITH sent AS (
    SELECT DISTINCT notice_id, true AS was_sent FROM dispatch_responses WHERE http_status < 400 AND error_text IS NULL
)
SELECT DISTINCT notice_id, run_id, coalesce(meta.partner_id, '???') AS partner_id, to_addr,
    coalesce(cc_addr, '') AS cc_addr, subject,
    CASE WHEN simulate THEN 'simulated_run' WHEN was_sent THEN 'already_sent'
        WHEN to_addr IS NULL OR subject IS NULL THEN 'unsendable' ELSE 'post' END AS handling,
    CASE WHEN handling = 'post' THEN 'simulado' END AS status
FROM notice_queue LEFT JOIN sla_runs USING (run_id) LEFT JOIN sent USING (notice_id)

-- The nested audit document of each scheduled run.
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
),
log AS (
    SELECT notice_id, run_id, coalesce(partner_id, '???') AS partner_id, to_addr,
        coalesce(cc_addr, '') AS cc_addr, subject,
        CASE WHEN simulate THEN 'simulado' WHEN ok THEN 'enviado' WHEN NOT ok THEN 'erro: ' || error
            ELSE 'pendente' END AS status,
        coalesce(attempts, 0) AS attempts, last_at AS last_response_at
    FROM notices LEFT JOIN sla_runs USING (run_id) LEFT JOIN outcomes USING (notice_id)
)
SELECT run_id, regexp_replace(strftime(started_at, '%Y-%m-%dT%H:%M:%S.%f'), '\.0+$', '') AS executed_at,
    if(simulate, 'SIMULACAO', 'PRODUCAO') AS run_mode,
    count(status) AS total_payloads,
    count(*) FILTER (status IN ('simulado', 'enviado')) AS sent_count,
    count(*) FILTER (status LIKE 'erro: %') AS error_count,
    coalesce(
        list(struct_pack(notice_id, partner_id, to_addr, cc_addr, subject, status) ORDER BY notice_id)
            FILTER (notice_id IS NOT NULL),
        []
    ) AS details
FROM sla_runs LEFT JOIN log USING (run_id)
GROUP BY ALL

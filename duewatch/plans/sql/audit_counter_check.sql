-- Archived audit documents whose counters differ from a recount.
WITH recounted AS (
    SELECT *, coalesce(len(details), 0)::INT AS listed_total,
        coalesce(len([e FOR e IN details IF e.status IN ('simulado', 'enviado')]), 0)::INT AS listed_sent,
        coalesce(len([e FOR e IN details IF e.status LIKE 'erro%']), 0)::INT AS listed_errors
    FROM audit_logs
)
SELECT log_id, listed_total, listed_sent, listed_errors,
    if(total_payloads IS DISTINCT FROM listed_total, ['total_payloads'], [])
        || if(sent_count IS DISTINCT FROM listed_sent, ['sent_count'], [])
        || if(error_count IS DISTINCT FROM listed_errors, ['error_count'], []) AS wrong_counters
FROM recounted
WHERE len(wrong_counters) > 0

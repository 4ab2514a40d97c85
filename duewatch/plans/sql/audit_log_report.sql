-- One line for each entry of the archived audit documents.
WITH entries AS (
    SELECT log_id, generate_subscripts(details, 1)::INT AS entry_pos, run_mode, unnest(details) AS entry
    FROM audit_logs
)
SELECT log_id, entry_pos, run_mode, entry.partner_id, entry.to_addr, nullif(entry.cc_addr, '') AS cc_addr,
    entry.subject, entry.status,
    CASE contains(entry.status, 'erro') WHEN true THEN 'ERRO' WHEN false THEN 'OK' END AS flag,
    regexp_replace(strftime(entry.logged_at, '%Y-%m-%dT%H:%M:%S.%f'), '\.0+$', '') AS logged_text
FROM entries

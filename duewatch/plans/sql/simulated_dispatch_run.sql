-- One log row for each sendable element of the readable notice files.
WITH files AS (
    SELECT file_id, run_id, json_extract(if(json_valid(file_text), file_text, '[]'), '$[*]') AS elements
    FROM payload_files
),
payloads AS (
    SELECT file_id, run_id, generate_subscripts(elements, 1)::INT AS payload_pos, unnest(elements) AS payload
    FROM files
    WHERE list_bool_and([coalesce(json_type(element) = 'OBJECT', false) FOR element IN elements])
)
SELECT file_id, run_id, payload_pos, coalesce(payload ->> '$._metadata.distribuidor_id', '???') AS partner_id,
    payload ->> 'to' AS to_addr, coalesce(payload ->> 'cc', '') AS cc_addr, payload ->> 'subject' AS subject,
    'simulado' AS status
FROM payloads
WHERE to_addr IS NOT NULL AND subject IS NOT NULL

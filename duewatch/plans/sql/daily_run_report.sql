-- One report line for each late unit of a simulated production run whose exemptions are a setting.
WITH branches AS (
    SELECT partner_id, tax_id FROM deliveries GROUP BY ALL HAVING max(file_date) < DATE '2026-07-10'
),
contacts AS (
    SELECT registry_pos, partner_id, coalesce(partner_name, 'nan') AS name,
        coalesce(regexp_replace(email_partner, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), 'nan') AS partner,
        coalesce(regexp_replace(email_internal, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), 'nan') AS analyst,
        coalesce(regexp_replace(email_extra, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), 'nan') AS extra,
        partner IN ('0', 'nan', 'None', '') AS used_fallback
    FROM partner_registry
    WHERE partner_id NOT IN ('D07', 'D08', 'P00000042')
)
SELECT row_number() OVER (ORDER BY registry_pos) AS entry_pos, partner_id,
    if(used_fallback, analyst, partner) AS to_addr,
    concat_ws(';', if(used_fallback, NULL, nullif(analyst, '')), if(extra IN ('0', 'nan', 'None', ''), NULL, extra))
        AS cc_addr,
    'Dados Pendentes - ' || name AS subject, 'simulado' AS status, 'OK' AS flag, 'SIMULACAO' AS run_mode,
    count(*) OVER () AS total_payloads, count(*) OVER () AS sent_count, 0::BIGINT AS error_count
FROM contacts JOIN branches USING (partner_id)

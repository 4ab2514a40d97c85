-- One notice for each late unit, redirected to the test address.
WITH branches AS (
    SELECT partner_id, tax_id, max(file_date) AS last_file_date FROM deliveries GROUP BY ALL
),
contacts AS (
    SELECT registry_pos, partner_id, coalesce(partner_name, 'nan') AS name,
        coalesce(regexp_replace(email_partner, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), 'nan') AS partner,
        coalesce(regexp_replace(email_internal, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), 'nan') AS analyst,
        coalesce(regexp_replace(email_extra, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), 'nan') AS extra
    FROM partner_registry
),
routed AS (
    SELECT *, partner IN ('0', 'nan', 'None', '') AS used_fallback,
        if(used_fallback, analyst, partner) AS real_to,
        if(used_fallback, '', analyst) AS analyst_cc,
        CASE WHEN extra IN ('0', 'nan', 'None', '') THEN analyst_cc WHEN analyst_cc = '' THEN extra
            ELSE analyst_cc || ';' || extra END AS real_cc
    FROM contacts
)
SELECT registry_pos, partner_id, tax_id, 'analista.teste@empresa.com' AS to_addr, '' AS cc_addr,
    'Dados Pendentes - ' || name AS subject,
    concat_ws(
        chr(10) || chr(10),
        'Prezado(a),',
        'Identificamos que os dados de sell-out de ' || name || ' nao foram recebidos desde '
            || strftime(last_file_date, '%d/%m/%Y') || '.',
        'Solicitamos o envio retroativo dos dados referentes ao periodo de '
            || strftime(last_file_date + 1, '%d/%m/%Y') || ' a 15/07/2026.',
        'Caso ja tenha enviado, por favor desconsidere esta mensagem.',
        'Atenciosamente,' || chr(10) || 'Equipe de Inteligencia de Vendas'
    ) AS body,
    'high' AS importance, real_to AS original_to, real_cc AS original_cc, 'Teste' AS send_mode,
    (len([d FOR d IN generate_series(last_file_date, DATE '2026-07-15', INTERVAL 1 DAY) IF isodow(d) < 6]) - 1)::INT
        AS days_late
FROM routed JOIN branches USING (partner_id)
WHERE last_file_date < DATE '2026-07-10'
    AND partner_id NOT IN (SELECT partner_id FROM sla_exemptions WHERE partner_id IS NOT NULL)

-- The recipient and the copies of each registry row's notice.
WITH contacts AS (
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
SELECT registry_pos, partner_id, real_to AS to_addr, real_cc AS cc_addr, used_fallback,
    analyst IN ('0', 'nan', 'None', '') AS contact_problem
FROM routed

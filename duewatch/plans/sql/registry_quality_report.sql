-- The faults of each registry row.
WITH contacts AS (
    SELECT registry_pos, partner_id, coalesce(partner_name, 'nan') AS name,
        coalesce(regexp_replace(email_partner, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), 'nan') AS partner,
        coalesce(regexp_replace(email_internal, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), 'nan') AS analyst,
        coalesce(regexp_replace(email_extra, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), 'nan') AS extra
    FROM partner_registry
),
pieces AS (
    SELECT registry_pos, partner_id, unnest(string_split(contact, ';')) AS piece
    FROM (SELECT *, unnest([partner, analyst, extra]) AS contact FROM contacts)
    WHERE contact NOT IN ('0', 'nan', 'None', '')
)
SELECT registry_pos, partner_id, 'repeated_id' AS problem
FROM partner_registry QUALIFY count(*) OVER (PARTITION BY partner_id) > 1
UNION
SELECT registry_pos, partner_id, 'no_name'
FROM partner_registry WHERE regexp_full_match(coalesce(partner_name, ''), '[\s\v\x85\pZ]*')
UNION
SELECT registry_pos, partner_id, 'bad_tax_id'
FROM partner_registry WHERE NOT regexp_full_match(coalesce(registry_tax_id, ''), '[0-9]{14}')
UNION
SELECT registry_pos, partner_id, 'no_partner_contact' FROM contacts WHERE partner IN ('0', 'nan', 'None', '')
UNION
SELECT registry_pos, partner_id, 'no_internal_contact' FROM contacts WHERE analyst IN ('0', 'nan', 'None', '')
UNION
SELECT registry_pos, partner_id, 'malformed_address'
FROM pieces WHERE NOT regexp_full_match(piece, '[\s\v\x85\pZ]*[^@\s\v\x85\pZ]+@[^@\s\v\x85\pZ]+[\s\v\x85\pZ]*')

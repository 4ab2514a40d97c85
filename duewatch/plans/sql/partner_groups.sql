-- The groups of partners that chains of shared tax roots and addresses link.
WITH RECURSIVE links AS (
    SELECT partner_id, registry_tax_id[:8] AS link
    FROM partner_registry WHERE regexp_full_match(registry_tax_id, '[0-9]{14}')
    UNION
    SELECT partner_id, lower(regexp_replace(contact, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
    FROM (SELECT partner_id, unnest([email_partner, email_extra]) AS contact FROM partner_registry)
    WHERE contains(contact, '@')
),
reached AS (
    SELECT DISTINCT partner_id AS origin, partner_id FROM partner_registry
    UNION
    SELECT origin, other.partner_id
    FROM reached JOIN links USING (partner_id) JOIN links other ON other.link = links.link
)
SELECT origin AS partner_id, min(reached.partner_id) AS group_id, count(*) AS group_size FROM reached GROUP BY origin

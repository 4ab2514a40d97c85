-- The registered partner behind each unknown sender id.
WITH strangers AS (
    SELECT partner_id AS sender_id, tax_id, count(*) AS files
    FROM deliveries ANTI JOIN partner_registry USING (partner_id)
    WHERE partner_id IS NOT NULL
    GROUP BY ALL
),
matches AS (
    SELECT sender_id, 'id' AS rule, partner_id, registry_pos
    FROM strangers JOIN partner_registry
        ON upper(regexp_replace(sender_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
            = upper(regexp_replace(partner_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
    UNION ALL
    SELECT sender_id, 'tax_id', partner_id, registry_pos
    FROM strangers JOIN partner_registry ON tax_id = registry_tax_id AND regexp_full_match(tax_id, '[0-9]{14}')
),
best AS (
    SELECT sender_id, rule, arg_min(partner_id, registry_pos) AS suggested_id, count(DISTINCT partner_id) AS found
    FROM matches
    GROUP BY sender_id, rule
    QUALIFY row_number() OVER (PARTITION BY sender_id ORDER BY rule) = 1
)
SELECT sender_id, sum(files)::BIGINT AS row_count, coalesce(rule, 'none') AS matched_by, suggested_id,
    coalesce(found, 0) AS candidates
FROM strangers LEFT JOIN best USING (sender_id)
GROUP BY ALL

-- The registry's contacts after the latest edit of each.
WITH latest AS (
    SELECT * FROM contact_edits
    QUALIFY row_number() OVER (PARTITION BY partner_id, field_name ORDER BY edited_at DESC, edit_id DESC) = 1
),
cells AS (
    SELECT registry_pos, partner_id, field_name, old_value, if(edit_id IS NULL, old_value, new_value) AS merged
    FROM partner_registry
        UNPIVOT INCLUDE NULLS (old_value FOR field_name IN (email_partner, email_internal, email_extra))
    LEFT JOIN latest USING (partner_id, field_name)
)
SELECT registry_pos, partner_id,
    max(merged) FILTER (field_name = 'email_partner') AS email_partner,
    max(merged) FILTER (field_name = 'email_internal') AS email_internal,
    max(merged) FILTER (field_name = 'email_extra') AS email_extra,
    (count(*) FILTER (merged IS DISTINCT FROM old_value))::INT AS changed_fields
FROM cells
GROUP BY ALL

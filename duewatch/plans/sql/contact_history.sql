-- The period in which each reported address was in force.
WITH effective AS (
    SELECT * FROM contact_edits
    WHERE field_name IN ('email_partner', 'email_internal', 'email_extra')
    QUALIFY row_number() OVER (PARTITION BY partner_id, field_name, edited_at ORDER BY edit_id DESC) = 1
),
changes AS (
    SELECT * FROM effective
    WINDOW timeline AS (PARTITION BY partner_id, field_name ORDER BY edited_at)
    QUALIFY row_number() OVER timeline = 1 OR new_value IS DISTINCT FROM lag(new_value) OVER timeline
)
SELECT partner_id, field_name, (row_number() OVER timeline)::INT AS version_no, new_value AS address,
    edited_at AS valid_from, lead(edited_at) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY partner_id, field_name ORDER BY edited_at)

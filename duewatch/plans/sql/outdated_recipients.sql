-- Notices that were not addressed to the contact last reported before them.
WITH notices AS (
    SELECT DISTINCT *, meta.partner_id AS partner_id FROM notice_queue
),
in_force AS (
    SELECT notice_id, partner_id,
        lower(regexp_replace(meta.original_to, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS used_address,
        lower(regexp_replace(new_value, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS current_address,
        edit_id, edited_at
    FROM notices JOIN contact_edits USING (partner_id)
    WHERE field_name = 'email_partner' AND edited_at <= created_at
    QUALIFY row_number() OVER (PARTITION BY notice_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT * FROM in_force WHERE contains(current_address, '@') AND used_address IS DISTINCT FROM current_address

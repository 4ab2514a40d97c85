-- The registered contacts that each notice left out, and its claimed delay beside the true one.
WITH contacts AS (
    SELECT partner_id, arg_min(concat_ws(';', email_partner, email_internal, email_extra), registry_pos) AS listed
    FROM partner_registry
    GROUP BY ALL
),
notices AS (
    SELECT DISTINCT notice_id, partner_id, created_at, meta.days_late AS claimed_days, [
        [
            lower(regexp_replace(piece, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
            FOR piece IN string_split(text, ';') IF contains(piece, '@')
        ] FOR text IN [listed, concat_ws(';', meta.original_to, meta.original_cc)]
    ] AS addresses
    FROM notice_queue JOIN contacts ON partner_id = meta.partner_id
),
known AS (
    SELECT notice_id, max(file_date) AS last_file_date
    FROM notices JOIN deliveries USING (partner_id)
    WHERE loaded_at <= created_at
    GROUP BY ALL
)
SELECT notice_id, partner_id,
    list_sort(list_distinct([one FOR one IN addresses[1] IF NOT list_contains(addresses[2], one)])) AS missing_contacts,
    last_file_date,
    (len([d FOR d IN generate_series(last_file_date, created_at::DATE, INTERVAL 1 DAY) IF isodow(d) < 6]) - 1)::INT
        AS actual_days,
    claimed_days, claimed_days::BIGINT - actual_days AS days_off
FROM notices LEFT JOIN known USING (notice_id)

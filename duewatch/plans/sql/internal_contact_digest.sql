-- The late partners of each internal analyst.
WITH first_rows AS (
    SELECT * FROM partner_registry QUALIFY row_number() OVER (PARTITION BY partner_id ORDER BY registry_pos) = 1
),
last_files AS (
    SELECT partner_id, max(file_date) AS last_file_date FROM deliveries GROUP BY ALL
),
late AS (
    SELECT partner_id,
        CASE WHEN contains(email_internal, '@')
            THEN lower(regexp_replace(email_internal, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) END AS contact,
        (len([d FOR d IN generate_series(last_file_date, DATE '2026-07-15', INTERVAL 1 DAY) IF isodow(d) < 6]) - 1)::INT
            AS days_late
    FROM first_rows JOIN last_files USING (partner_id)
    WHERE last_file_date < DATE '2026-07-10'
        AND partner_id NOT IN (SELECT partner_id FROM sla_exemptions WHERE partner_id IS NOT NULL)
)
SELECT contact, count(*) AS late_count, sum(days_late)::BIGINT AS total_days_late,
    list(partner_id ORDER BY days_late DESC, partner_id)[:10] AS worst_partners
FROM late
GROUP BY contact

-- Account owners ranked by the share of their partners that are late.
WITH first_rows AS (
    SELECT * FROM partner_registry QUALIFY row_number() OVER (PARTITION BY partner_id ORDER BY registry_pos) = 1
),
last_files AS (
    SELECT partner_id, max(file_date) AS last_file_date FROM deliveries GROUP BY ALL
),
partners AS (
    SELECT nullif(upper(regexp_replace(owner_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '')
        AS owner_name, last_file_date,
        EXISTS (FROM sla_exemptions e WHERE e.partner_id = first_rows.partner_id) AS is_exempt,
        (len([d FOR d IN generate_series(last_file_date, DATE '2026-07-15', INTERVAL 1 DAY) IF isodow(d) < 6]) - 1)::INT
            AS age
    FROM first_rows LEFT JOIN last_files USING (partner_id)
),
owners AS (
    SELECT owner_name, count(*) AS partners, count(*) FILTER (is_exempt) AS exempt_count,
        count(*) FILTER (last_file_date IS NULL) AS never_delivered,
        count(*) FILTER (NOT is_exempt AND last_file_date < DATE '2026-07-10') AS late_count,
        max(age) FILTER (NOT is_exempt AND last_file_date < DATE '2026-07-10') AS worst_days_late,
        late_count / count(*) AS late_share
    FROM partners
    GROUP BY owner_name
)
SELECT *, (rank() OVER (ORDER BY late_share DESC))::INT AS late_rank FROM owners

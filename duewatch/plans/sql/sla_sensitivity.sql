-- Notices and late partners under each limit from 0 to 15.
WITH branches AS (
    SELECT partner_id, tax_id, max(file_date) AS last_file_date FROM deliveries GROUP BY ALL
),
units AS (
    SELECT * FROM partner_registry JOIN branches USING (partner_id) ANTI JOIN sla_exemptions USING (partner_id)
),
weekdays AS (
    SELECT day::DATE AS day
    FROM generate_series(DATE '2026-06-01', DATE '2026-07-15', INTERVAL 1 DAY) AS days(day)
    WHERE isodow(day) < 6
),
limits AS (
    SELECT (row_number() OVER (ORDER BY day DESC) - 1)::INT AS sla_days, day AS cutoff FROM weekdays
)
SELECT sla_days, cutoff, count(partner_id) AS notices, count(DISTINCT partner_id) AS late_partners
FROM limits LEFT JOIN units ON last_file_date < cutoff
WHERE sla_days <= 15
GROUP BY ALL

-- The daily check with holidays taken out of the business days.
WITH branches AS (
    SELECT partner_id, tax_id, max(file_date) AS last_file_date FROM deliveries GROUP BY ALL
),
business_days AS (
    SELECT day::DATE AS day
    FROM generate_series(
        (SELECT least(min(file_date), DATE '2020-01-01') FROM deliveries), DATE '2026-07-15', INTERVAL 1 DAY
    ) AS days(day)
    WHERE isodow(day) < 6 AND day NOT IN (SELECT holiday_date FROM holiday_calendar)
),
limit_day AS (
    SELECT day FROM business_days WHERE day < DATE '2026-07-15' ORDER BY day DESC LIMIT 1 OFFSET 2
)
SELECT registry_pos, partner_id, tax_id, last_file_date, (SELECT day FROM limit_day) AS cutoff,
    (SELECT count(*) - 1 FROM business_days WHERE day >= last_file_date)::INT AS days_late
FROM partner_registry JOIN branches USING (partner_id)
WHERE last_file_date < (SELECT day FROM limit_day)
    AND partner_id NOT IN (SELECT partner_id FROM sla_exemptions WHERE partner_id IS NOT NULL)

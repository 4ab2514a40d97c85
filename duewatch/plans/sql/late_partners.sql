-- Registry rows and branches whose last file is older than the cutoff.
WITH branches AS (
    SELECT partner_id, tax_id, max(file_date) AS last_file_date FROM deliveries GROUP BY ALL
)
SELECT registry_pos, partner_id, tax_id, partner_name, last_file_date,
    (len([d FOR d IN generate_series(last_file_date, DATE '2026-07-15', INTERVAL 1 DAY) IF isodow(d) < 6]) - 1)::INT
        AS days_late
FROM partner_registry JOIN branches USING (partner_id)
WHERE last_file_date < DATE '2026-07-10'
    AND partner_id NOT IN (SELECT partner_id FROM sla_exemptions WHERE partner_id IS NOT NULL)

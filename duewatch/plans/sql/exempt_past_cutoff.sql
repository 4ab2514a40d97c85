-- Overdue branches that an exemption hides.
WITH branches AS (
    SELECT partner_id, tax_id, max(file_date) AS last_file_date FROM deliveries GROUP BY ALL
)
SELECT partner_id, tax_id, last_file_date,
    (len([d FOR d IN generate_series(last_file_date, DATE '2026-07-15', INTERVAL 1 DAY) IF isodow(d) < 6]) - 1)::INT
        AS days_late,
    list_sort(list_distinct(list(reason))) AS reasons
FROM branches JOIN sla_exemptions USING (partner_id)
WHERE last_file_date < DATE '2026-07-10'
    AND partner_id IN (SELECT partner_id FROM partner_registry)
GROUP BY partner_id, tax_id, last_file_date

-- Late units whose partner is on time under another tax id.
WITH branches AS (
    SELECT partner_id, tax_id, max(file_date) AS last_file_date FROM deliveries GROUP BY ALL
),
freshest AS (
    SELECT partner_id, tax_id AS active_tax_id, last_file_date AS active_file_date
    FROM branches
    QUALIFY 1 = row_number() OVER (
        PARTITION BY partner_id ORDER BY last_file_date DESC NULLS LAST, tax_id DESC NULLS LAST
    )
)
SELECT registry_pos, partner_id, tax_id, last_file_date, active_tax_id, active_file_date
FROM partner_registry JOIN branches USING (partner_id) JOIN freshest USING (partner_id)
WHERE last_file_date < DATE '2026-07-10'
    AND partner_id NOT IN (SELECT partner_id FROM sla_exemptions WHERE partner_id IS NOT NULL)
    AND active_file_date >= DATE '2026-07-10'

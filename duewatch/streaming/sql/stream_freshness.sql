-- The newest file and the late flag of each registered branch.
SELECT partner_id, tax_id, max(file_date) AS last_file_date, max(loaded_at) AS last_loaded_at,
    coalesce(sum(line_count), 0)::BIGINT AS total_lines,
    coalesce(max(file_date) < DATE '2026-07-10', false)
        AND partner_id NOT IN (SELECT partner_id FROM sla_exemptions WHERE partner_id IS NOT NULL) AS is_late
FROM deliveries
WHERE partner_id IN (SELECT partner_id FROM partner_registry)
GROUP BY partner_id, tax_id

-- The newest dates and total lines of each registered branch, numbered oldest first.
SELECT partner_id, tax_id, max(invoice_date) AS last_invoice_date, max(file_date) AS last_file_date,
    sum(line_count)::BIGINT AS total_lines,
    row_number() OVER (ORDER BY max(file_date) NULLS LAST, partner_id, tax_id NULLS LAST) AS sort_pos
FROM deliveries
WHERE partner_id IN (SELECT partner_id FROM partner_registry)
GROUP BY partner_id, tax_id

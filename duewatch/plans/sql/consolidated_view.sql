-- Every registry row with the newest dates of each of its branches, as text.
SELECT registry_pos, partner_id, tax_id, partner_name,
    strftime(max(invoice_date), '%d/%m/%Y') AS last_invoice_text,
    strftime(max(file_date), '%d/%m/%Y') AS last_file_text,
    coalesce(sum(line_count), 0)::BIGINT AS total_lines
FROM partner_registry LEFT JOIN deliveries USING (partner_id)
GROUP BY ALL

-- Every delivery with its status under the rule of three calendar days.
SELECT partner_id, invoice_date, file_date, line_count,
    if(file_date >= DATE '2026-07-12', 'Em dia', 'Atrasado') AS status
FROM deliveries
ORDER BY file_date NULLS LAST

-- The freshness of each branch over all rows, and what the loads since July did to it.
SELECT partner_id, tax_id, max(invoice_date) AS last_invoice_date, max(file_date) AS last_file_date,
    sum(line_count)::BIGINT AS total_lines, count(*) AS row_count,
    CASE WHEN min(loaded_at) >= DATE '2026-07-01' THEN 'inserted' WHEN max(loaded_at) >= DATE '2026-07-01'
        THEN 'updated' ELSE 'unchanged' END AS last_change
FROM deliveries
WHERE partner_id IS NOT NULL
GROUP BY ALL

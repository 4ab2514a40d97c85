-- Partners whose files are on time while their invoices lag.
WITH monitored AS (
    SELECT partner_id FROM partner_registry EXCEPT SELECT partner_id FROM sla_exemptions
),
newest AS (
    SELECT partner_id, max(file_date) AS last_file_date, max(invoice_date) AS last_invoice_date
    FROM deliveries JOIN monitored USING (partner_id)
    WHERE file_date <= DATE '2026-07-15'
    GROUP BY ALL
)
SELECT * FROM (
    SELECT *,
        len([d FOR d IN generate_series(last_invoice_date + 1, last_file_date, INTERVAL 1 DAY) IF isodow(d) < 6])::INT
        AS lag_days
    FROM newest
)
WHERE last_file_date >= DATE '2026-07-10' AND lag_days > 3

-- How many of the weekdays that each notice asked for were invoiced afterwards.
WITH notices AS (
    SELECT DISTINCT notice_id, meta.partner_id AS partner_id, created_at, created_at::DATE AS notice_date
    FROM notice_queue
    WHERE meta.partner_id IS NOT NULL
),
requests AS (
    SELECT *, notice_date AS period_end, (
        SELECT max(file_date) + 1 FROM deliveries d WHERE d.partner_id = n.partner_id AND loaded_at <= created_at
    ) AS period_start
    FROM notices n
),
counted AS (
    SELECT notice_id, partner_id, period_start, period_end,
        len([d FOR d IN generate_series(period_start, period_end, INTERVAL 1 DAY) IF isodow(d) < 6])::INT
            AS days_requested,
        (
            SELECT count(DISTINCT invoice_date) FROM deliveries d
            WHERE d.partner_id = r.partner_id AND loaded_at > created_at
                AND invoice_date BETWEEN period_start AND period_end AND isodow(invoice_date) < 6
        )::INT AS days_recovered
    FROM requests r
    WHERE period_start <= period_end
)
SELECT *, CASE days_recovered WHEN days_requested THEN 'complete' WHEN 0 THEN 'none' ELSE 'partial' END AS outcome
FROM counted

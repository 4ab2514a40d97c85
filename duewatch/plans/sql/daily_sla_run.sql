-- The summary of a simulated run in test mode.
WITH branches AS (
    SELECT partner_id, tax_id, max(file_date) AS last_file_date FROM deliveries GROUP BY ALL
),
units AS (
    SELECT coalesce(last_file_date < DATE '2026-07-10', false)
        AND partner_id NOT IN (SELECT partner_id FROM sla_exemptions WHERE partner_id IS NOT NULL) AS is_late
    FROM partner_registry LEFT JOIN branches USING (partner_id)
)
SELECT DATE '2026-07-15' AS run_date, DATE '2026-07-10' AS cutoff, count(*) AS monitored,
    count(*) FILTER (NOT is_late) AS on_time, count(*) FILTER (is_late) AS late_count,
    (SELECT count(DISTINCT partner_id) FROM sla_exemptions) AS exemptions,
    late_count AS notices, late_count AS sent_count, 0::BIGINT AS error_count,
    'Teste' AS send_mode, 'SIMULACAO' AS run_mode
FROM units

-- The counts of the daily check, with the delays that count as on time.
WITH branches AS (
    SELECT partner_id, tax_id, max(file_date) AS last_file_date FROM deliveries GROUP BY ALL
),
units AS (
    SELECT last_file_date, coalesce(last_file_date < DATE '2026-07-10', false) AS is_overdue,
        is_overdue AND partner_id NOT IN (SELECT partner_id FROM sla_exemptions WHERE partner_id IS NOT NULL) AS is_late
    FROM partner_registry LEFT JOIN branches USING (partner_id)
)
SELECT DATE '2026-07-15' AS run_date, DATE '2026-07-10' AS cutoff, count(*) AS monitored,
    count(*) FILTER (NOT is_late) AS on_time, count(*) FILTER (is_late) AS late_count,
    count(*) FILTER (is_overdue AND NOT is_late) AS excused_past_cutoff,
    count(*) FILTER (last_file_date IS NULL) AS without_dated_file
FROM units

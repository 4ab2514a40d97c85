-- Partners that were late a week ago or are late now.
WITH monitored AS (
    SELECT partner_id FROM partner_registry EXCEPT SELECT partner_id FROM sla_exemptions
),
partners AS (
    SELECT partner_id,
        max(file_date) FILTER (file_date <= DATE '2026-07-08') AS previous_file_date,
        max(file_date) FILTER (file_date <= DATE '2026-07-15') AS last_file_date,
        coalesce(previous_file_date < DATE '2026-07-03', false) AS was_late,
        coalesce(last_file_date < DATE '2026-07-10', false) AS is_late
    FROM deliveries JOIN monitored USING (partner_id)
    GROUP BY partner_id
)
SELECT partner_id, previous_file_date, last_file_date,
    CASE WHEN NOT was_late THEN 'newly_late' WHEN NOT is_late THEN 'recovered' ELSE 'still_late' END AS status_change
FROM partners
WHERE was_late OR is_late

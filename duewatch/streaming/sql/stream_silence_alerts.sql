-- One alert for each time that a monitored partner had no load for four weekdays.
WITH monitored AS (
    SELECT partner_id FROM partner_registry EXCEPT SELECT partner_id FROM sla_exemptions
),
due AS (
    SELECT partner_id, day AS last_load_date,
        [d::DATE FOR d IN generate_series(day + 1, day + 7, INTERVAL 1 DAY) IF isodow(d) < 6][4] AS alert_date
    FROM (SELECT DISTINCT partner_id, loaded_at::DATE AS day FROM deliveries JOIN monitored USING (partner_id))
)
SELECT *, (
    SELECT min(loaded_at) FROM deliveries d WHERE d.partner_id = due.partner_id AND loaded_at::DATE > alert_date
) AS closed_at
FROM due
WHERE alert_date <= DATE '2026-07-15' AND NOT EXISTS (
    FROM deliveries d
    WHERE d.partner_id = due.partner_id AND loaded_at::DATE BETWEEN last_load_date + 1 AND alert_date
)

-- Exempt partners judged by their own agreed limit.
WITH last_files AS (
    SELECT partner_id, max(file_date) AS last_file_date FROM deliveries GROUP BY ALL
),
limits AS (
    SELECT partner_id, max(agreed_days) AS agreed_days, DATE '2026-07-15' AS run_date
    FROM sla_exemptions
    WHERE agreed_days BETWEEN 1 AND 260 AND partner_id IN (SELECT partner_id FROM partner_registry)
    GROUP BY partner_id
),
checked AS (
    SELECT *,
        [d::DATE FOR d IN generate_series(run_date - 1, run_date - 370, -INTERVAL 1 DAY) IF isodow(d) < 6][agreed_days]
            AS cutoff
    FROM limits LEFT JOIN last_files USING (partner_id)
)
SELECT partner_id, agreed_days, cutoff, last_file_date, coalesce(last_file_date < cutoff, false) AS breached,
    CASE WHEN breached
        THEN len([d FOR d IN generate_series(last_file_date, run_date, INTERVAL 1 DAY) IF isodow(d) < 6]) - 1
    END::INT AS days_late
FROM checked

-- The owed working days that no file date or invoice date covers.
WITH monitored AS (
    SELECT partner_id FROM partner_registry EXCEPT SELECT partner_id FROM sla_exemptions
),
working_days AS (
    SELECT day::DATE AS day
    FROM generate_series(DATE '2025-12-01', DATE '2026-07-14', INTERVAL 1 DAY) AS days(day)
    WHERE isodow(day) < 6 AND day NOT IN (SELECT holiday_date FROM holiday_calendar)
),
owed AS (
    SELECT partner_id, day, row_number() OVER (PARTITION BY partner_id ORDER BY day) AS place
    FROM (SELECT partner_id, min(file_date) AS first_file_date FROM deliveries GROUP BY ALL)
    JOIN monitored USING (partner_id)
    JOIN working_days ON day >= first_file_date
),
missing AS (
    SELECT partner_id, day, place - row_number() OVER (PARTITION BY partner_id ORDER BY day) AS series
    FROM owed
    ANTI JOIN (SELECT partner_id, unnest([file_date, invoice_date]) AS day FROM deliveries) USING (partner_id, day)
)
SELECT partner_id, day AS missing_date, min(day) OVER (PARTITION BY partner_id, series) AS gap_start FROM missing

-- The late weekdays that follow each file date, found by listing them.
WITH spans AS (
    SELECT *, lead(file_date) OVER (PARTITION BY partner_id ORDER BY file_date) AS next_date
    FROM (SELECT DISTINCT partner_id, file_date FROM deliveries)
    WHERE file_date <= DATE '2026-07-15' AND partner_id IN (SELECT partner_id FROM partner_registry)
),
span_days AS (
    SELECT *,
        unnest(generate_series(file_date, coalesce(next_date - 1, DATE '2026-07-15'), INTERVAL 1 DAY))::DATE AS day
    FROM spans
)
SELECT partner_id, file_date AS last_file_date, min(day) AS first_late_day, max(day) AS last_late_day,
    count(*)::INT AS late_days, next_date AS resumed_on
FROM span_days
WHERE isodow(day) < 6
    AND file_date < [d::DATE FOR d IN generate_series(day - 1, day - 7, -INTERVAL 1 DAY) IF isodow(d) < 6][3]
GROUP BY ALL

-- The Kaplan-Meier curve of the silences between files.
WITH spans AS (
    SELECT *, lead(file_date) OVER (PARTITION BY partner_id ORDER BY file_date) AS next_date
    FROM (SELECT DISTINCT partner_id, file_date FROM deliveries)
    WHERE file_date <= DATE '2026-07-15' AND partner_id IS NOT NULL
),
silences AS (
    SELECT next_date IS NOT NULL AS has_ended,
        len([d FOR d IN generate_series(file_date + 1, last_day, INTERVAL 1 DAY) IF isodow(d) < 6])::INT AS silent_days
    FROM (SELECT *, coalesce(next_date, DATE '2026-07-15') AS last_day FROM spans)
),
steps AS (
    SELECT silent_days,
        (SELECT count(*) FROM silences other WHERE other.silent_days >= lengths.silent_days) AS at_risk, ended
    FROM (SELECT silent_days, count(*) AS ended FROM silences WHERE has_ended AND silent_days > 0 GROUP BY ALL) lengths
)
SELECT *, product(1 - ended / at_risk) OVER (ORDER BY silent_days) AS still_silent FROM steps

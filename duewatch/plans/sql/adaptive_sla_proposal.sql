-- A limit for each partner from the 90th percentile of its gaps between files.
WITH spans AS (
    SELECT *, lead(file_date) OVER (PARTITION BY partner_id ORDER BY file_date) AS next_date
    FROM (SELECT DISTINCT partner_id, file_date FROM deliveries)
    WHERE file_date <= DATE '2026-07-15' AND partner_id IN (SELECT partner_id FROM partner_registry)
),
gaps AS (
    SELECT partner_id,
        len([d FOR d IN generate_series(file_date + 1, next_date - 1, INTERVAL 1 DAY) IF isodow(d) < 6])::INT AS gap
    FROM spans
    WHERE next_date IS NOT NULL
),
usual AS (
    SELECT partner_id, gap AS usual_gap, greatest(gap + 1, 3) AS proposed_days
    FROM gaps
    QUALIFY row_number() OVER (PARTITION BY partner_id ORDER BY gap)
        = (9 * count(*) OVER (PARTITION BY partner_id) + 9) // 10
)
SELECT partner_id, count(*)::INT AS gap_count, usual_gap, proposed_days,
    (count(*) FILTER (gap >= 3))::INT AS over_standard, (count(*) FILTER (gap >= proposed_days))::INT AS over_proposed
FROM gaps JOIN usual USING (partner_id)
GROUP BY ALL
HAVING count(*) >= 10

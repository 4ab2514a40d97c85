-- Weekdays whose lines are far from the median of the partner's previous twenty.
WITH days AS (
    SELECT partner_id, file_date, sum(line_count)::BIGINT AS day_lines
    FROM (SELECT DISTINCT * FROM deliveries)
    WHERE partner_id IS NOT NULL AND line_count >= 0 AND isodow(file_date) < 6
    GROUP BY ALL
),
compared AS (
    SELECT *, median(day_lines) OVER recent AS baseline
    FROM days
    WINDOW recent AS (PARTITION BY partner_id ORDER BY file_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER recent >= 10
)
SELECT *, if(day_lines < baseline, 'low', 'high') AS direction
FROM compared
WHERE baseline > 0 AND (day_lines < baseline / 4 OR day_lines > baseline * 4)

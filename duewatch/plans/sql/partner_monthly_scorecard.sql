-- Each registered partner's files, covered weekdays and lines by month.
WITH months AS (
    SELECT partner_id, date_trunc('month', file_date)::DATE AS month_start,
        least(last_day(file_date), DATE '2026-07-15') AS month_end, count(*) AS file_count,
        (count(DISTINCT file_date) FILTER (isodow(file_date) < 6))::INT AS delivery_days,
        coalesce(sum(line_count) FILTER (line_count >= 0), 0)::BIGINT AS total_lines
    FROM (SELECT DISTINCT * FROM deliveries)
    WHERE file_date <= DATE '2026-07-15' AND partner_id IN (SELECT partner_id FROM partner_registry)
    GROUP BY ALL
)
SELECT m.partner_id, m.month_start, m.file_count, m.delivery_days,
    m.delivery_days / len([d FOR d IN generate_series(m.month_start, m.month_end, INTERVAL 1 DAY) IF isodow(d) < 6])
        AS coverage,
    m.total_lines, m.total_lines / nullif(previous.total_lines, 0) AS lines_ratio
FROM months m
LEFT JOIN months previous
    ON previous.partner_id = m.partner_id AND previous.month_start = m.month_start - INTERVAL 1 MONTH

-- Late partners ranked by the lines that they probably owe.
WITH monitored AS (
    SELECT partner_id FROM partner_registry EXCEPT SELECT partner_id FROM sla_exemptions
),
last_files AS (
    SELECT partner_id, max(file_date) AS last_file_date FROM deliveries GROUP BY ALL
),
late AS (
    SELECT partner_id, last_file_date,
        coalesce(sum(line_count) FILTER (line_count >= 0 AND file_date > last_file_date - 28), 0)::BIGINT
            AS recent_lines,
        len([d FOR d IN generate_series(last_file_date + 1, DATE '2026-07-15', INTERVAL 1 DAY) IF isodow(d) < 6])::INT
            AS missed_days
    FROM (SELECT DISTINCT * FROM deliveries) JOIN last_files USING (partner_id) JOIN monitored USING (partner_id)
    WHERE last_file_date < DATE '2026-07-10'
    GROUP BY partner_id, last_file_date
)
SELECT *, recent_lines * missed_days // 20 AS missing_lines, rank() OVER (ORDER BY missing_lines DESC) AS impact_rank
FROM late

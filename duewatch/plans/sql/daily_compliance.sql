-- Monitored, delivering and late partners on each weekday.
WITH monitored AS (
    SELECT partner_id FROM partner_registry EXCEPT SELECT partner_id FROM sla_exemptions
),
weekdays AS (
    SELECT day::DATE AS day
    FROM generate_series(DATE '2025-11-01', DATE '2026-07-15', INTERVAL 1 DAY) AS days(day)
    WHERE isodow(day) < 6
),
report_days AS (
    SELECT day, lag(day, 3) OVER (ORDER BY day) AS cutoff FROM weekdays QUALIFY day >= DATE '2025-12-01'
),
latest AS (
    SELECT day, partner_id, max(file_date) AS last_file_date
    FROM deliveries JOIN monitored USING (partner_id) JOIN report_days ON file_date <= day
    GROUP BY ALL
)
SELECT day AS report_date, count(partner_id) AS monitored, count(*) FILTER (last_file_date = day) AS delivered,
    count(*) FILTER (last_file_date < cutoff) AS late_count, late_count / nullif(count(partner_id), 0) AS late_share
FROM report_days LEFT JOIN latest USING (day)
GROUP BY day

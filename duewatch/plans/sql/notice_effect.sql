-- By delay, how often late partners delivered again within three weekdays, with and without a notice.
WITH days AS (
    SELECT day::DATE AS run_date,
        [d::DATE FOR d IN generate_series(run_date - 1, run_date - 7, -INTERVAL 1 DAY) IF isodow(d) < 6][3] AS cutoff,
        [d::DATE FOR d IN generate_series(run_date + 1, run_date + 7, INTERVAL 1 DAY) IF isodow(d) < 6][3] AS deadline
    FROM generate_series(DATE '2026-02-02', DATE '2026-07-10', INTERVAL 1 DAY) AS calendar(day)
    WHERE isodow(day) < 6
),
monitored AS (
    SELECT partner_id FROM partner_registry EXCEPT SELECT partner_id FROM sla_exemptions
),
cases AS (
    SELECT partner_id, run_date, max(file_date) FILTER (loaded_at < run_date) AS last_file_date,
        bool_or(loaded_at >= run_date) AS resumed
    FROM deliveries JOIN monitored USING (partner_id) JOIN days ON loaded_at::DATE <= deadline
    GROUP BY partner_id, run_date, cutoff
    HAVING last_file_date < cutoff
),
notified AS (
    SELECT DISTINCT meta.partner_id AS partner_id, created_at::DATE AS run_date, true AS got_notice
    FROM notice_queue JOIN dispatch_responses USING (notice_id)
    WHERE meta.send_mode IS DISTINCT FROM 'Teste' AND http_status < 400 AND error_text IS NULL
)
SELECT
    (len([d FOR d IN generate_series(last_file_date, run_date, INTERVAL 1 DAY) IF isodow(d) < 6]) - 1)::INT
        AS days_late,
    count(got_notice) AS chased, count(got_notice) FILTER (resumed) AS chased_resumed,
    chased_resumed / nullif(chased, 0) AS chased_rate,
    count(*) - chased AS unchased, count(*) FILTER (resumed) - chased_resumed AS unchased_resumed,
    unchased_resumed / nullif(unchased, 0) AS unchased_rate
FROM cases LEFT JOIN notified USING (partner_id, run_date)
GROUP BY 1

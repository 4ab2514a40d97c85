-- The late partners of each day with notices, and how many of them got one.
WITH monitored AS (
    SELECT partner_id FROM partner_registry EXCEPT SELECT partner_id FROM sla_exemptions
),
notified AS (
    SELECT DISTINCT created_at::DATE AS run_date, meta.partner_id AS partner_id, true AS got_notice FROM notice_queue
),
days AS (
    SELECT run_date,
        [d::DATE FOR d IN generate_series(run_date - 1, run_date - 7, -INTERVAL 1 DAY) IF isodow(d) < 6][3] AS cutoff
    FROM (SELECT DISTINCT run_date FROM notified)
),
late AS (
    SELECT run_date, partner_id
    FROM deliveries JOIN monitored USING (partner_id) JOIN days ON loaded_at < run_date
    GROUP BY run_date, cutoff, partner_id
    HAVING max(file_date) < cutoff
    EXCEPT
    SELECT run_date, partner_id FROM run_skips
)
SELECT run_date AS notice_date, count(partner_id) AS late_count, count(got_notice) AS notified,
    count(got_notice) / nullif(late_count, 0) AS coverage
FROM days LEFT JOIN late USING (run_date) LEFT JOIN notified USING (run_date, partner_id)
GROUP BY run_date

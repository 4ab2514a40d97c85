-- The punctuality of each real run's mail, and the exact percentiles of its calls.
WITH notices AS (
    SELECT run_id, notice_id, started_at,
        min(responded_at) FILTER (http_status < 400 AND error_text IS NULL) AS sent_at
    FROM notice_queue JOIN sla_runs USING (run_id) LEFT JOIN dispatch_responses USING (notice_id)
    GROUP BY ALL
),
sends AS (
    SELECT run_id, count(*) AS notices, count(*) FILTER (sent_at <= started_at + INTERVAL 300 SECOND) AS in_time,
        max(sent_at) AS last_sent_at
    FROM notices
    GROUP BY ALL
),
calls AS (
    SELECT run_id, count(*) AS calls, list(elapsed_ms ORDER BY elapsed_ms) FILTER (elapsed_ms >= 0) AS lengths
    FROM (SELECT DISTINCT * FROM dispatch_responses) JOIN notices USING (notice_id)
    GROUP BY ALL
)
SELECT run_id, coalesce(notices, 0) AS notices, coalesce(in_time, 0) AS sent_in_time, last_sent_at,
    coalesce(calls, 0) AS calls, coalesce(list_sum(lengths), 0)::BIGINT AS total_ms,
    lengths[(len(lengths) + 1) // 2] AS median_ms, lengths[(95 * len(lengths) + 99) // 100] AS p95_ms,
    coalesce(len([ms FOR ms IN lengths IF ms >= 30000]), 0) AS timeouts
FROM sla_runs LEFT JOIN sends USING (run_id) LEFT JOIN calls USING (run_id)
WHERE simulate IS NOT TRUE

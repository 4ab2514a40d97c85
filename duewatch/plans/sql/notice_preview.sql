-- The first message of each run.
SELECT run_id, notice_id, to_addr, cc_addr, subject, body, importance,
    count(*) OVER (PARTITION BY run_id) AS notice_count
FROM (SELECT DISTINCT * FROM notice_queue)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY created_at, notice_id) = 1

-- The time from each notice to its partner's next load.
WITH notices AS (
    SELECT DISTINCT notice_id, meta.partner_id AS partner_id, created_at, created_at::DATE AS notice_date
    FROM notice_queue
    WHERE meta.partner_id IS NOT NULL
),
answered AS (
    SELECT *, (
        SELECT min(loaded_at) FROM deliveries d WHERE d.partner_id = n.partner_id AND loaded_at > created_at
    ) AS next_loaded_at
    FROM notices n
)
SELECT notice_id, partner_id, next_loaded_at,
    date_diff('microsecond', created_at, next_loaded_at) / 1e6 / 3600 AS wait_hours,
    coalesce(
        next_loaded_at::DATE
            <= [d::DATE FOR d IN generate_series(notice_date + 1, notice_date + 7, INTERVAL 1 DAY) IF isodow(d) < 6][3],
        false
    ) AS answered_in_time
FROM answered

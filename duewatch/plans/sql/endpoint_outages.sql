-- Series of adjacent ten-minute slots in which at least 80% of the responses failed.
WITH responses AS (
    SELECT DISTINCT *, coalesce(http_status < 400 AND error_text IS NULL, false) AS ok FROM dispatch_responses
),
slotted AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, responded_at) AS slot FROM responses
),
bad_slots AS (
    SELECT slot FROM slotted GROUP BY slot HAVING 5 * count(*) FILTER (NOT ok) >= 4 * count(*)
),
starts AS (
    SELECT slot AS outage_start FROM bad_slots WHERE slot - INTERVAL 10 MINUTE NOT IN (FROM bad_slots)
)
SELECT outage_start, max(slot) + INTERVAL 10 MINUTE AS outage_end, count(*) AS responses,
    count(*) FILTER (NOT ok) AS failures, count(DISTINCT notice_id) FILTER (NOT ok) AS notices_hit
FROM slotted JOIN bad_slots USING (slot) ASOF JOIN starts ON slot >= outage_start
GROUP BY outage_start
HAVING failures >= 3

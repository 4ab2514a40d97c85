-- The rest period of 72 hours, applied to each partner's notices one after the other.
WITH RECURSIVE notices AS (
    SELECT DISTINCT notice_id, meta.partner_id AS partner_id, created_at, created_at::DATE AS notice_date
    FROM notice_queue
    WHERE meta.partner_id IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY partner_id ORDER BY created_at, notice_id) AS place FROM notices
),
walk AS (
    SELECT notice_id, partner_id, place, created_at AS kept_at, notice_id AS kept_notice_id, 1 AS reminder_no
    FROM numbered WHERE place = 1
    UNION ALL
    SELECT notice_id, partner_id, place, if(rested, created_at, kept_at), if(rested, notice_id, kept_notice_id),
        reminder_no + rested::INT
    FROM (
        SELECT n.*, kept_at, kept_notice_id, reminder_no, created_at >= kept_at + INTERVAL 72 HOUR AS rested
        FROM walk JOIN numbered n ON n.partner_id = walk.partner_id AND n.place = walk.place + 1
    )
)
SELECT notice_id, partner_id, notice_id = kept_notice_id AS kept, kept_notice_id, reminder_no FROM walk

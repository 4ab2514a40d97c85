-- Notices that should not have been written, with the reason.
WITH notices AS (
    SELECT DISTINCT notice_id, meta.partner_id AS partner_id, created_at, created_at::DATE AS notice_date
    FROM notice_queue
    WHERE meta.partner_id IS NOT NULL
),
dated AS (
    SELECT *,
        [d::DATE FOR d IN generate_series(notice_date - 1, notice_date - 7, -INTERVAL 1 DAY) IF isodow(d) < 6][3]
            AS cutoff
    FROM notices
),
judged AS (
    SELECT notice_id, partner_id, cutoff,
        CASE
            WHEN partner_id IN (SELECT partner_id FROM sla_exemptions) THEN 'exempt'
            WHEN EXISTS (FROM run_skips s WHERE s.partner_id = n.partner_id AND run_date = notice_date) THEN 'skipped'
            WHEN EXISTS (
                FROM deliveries d WHERE d.partner_id = n.partner_id AND loaded_at <= created_at AND file_date >= cutoff
            ) THEN 'on_time'
            WHEN EXISTS (
                FROM deliveries d
                WHERE d.partner_id = n.partner_id AND loaded_at > created_at
                    AND file_date >= cutoff AND file_date < notice_date
            ) THEN 'load_delay'
        END AS reason
    FROM dated n
)
SELECT * FROM judged WHERE reason IS NOT NULL

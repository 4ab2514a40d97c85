-- The distinct notices with their metadata flattened.
SELECT DISTINCT notice_id, run_id, to_addr, cc_addr, subject, body, importance, meta IS NOT NULL AS has_meta,
    meta.partner_id, meta.original_to, meta.original_cc, meta.send_mode, meta.days_late
FROM notice_queue

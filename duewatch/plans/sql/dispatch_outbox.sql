-- The JSON message of each notice that has a recipient and a subject.
SELECT DISTINCT notice_id, run_id,
    json_object(
        'to', to_addr, 'cc', coalesce(cc_addr, ''), 'subject', subject, 'body', body, 'importance', importance
    )::VARCHAR AS message
FROM notice_queue
WHERE to_addr IS NOT NULL AND subject IS NOT NULL

-- The versions and the current line count of each received file.
SELECT partner_id, file_name, count(*) AS versions, min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at, last(line_count ORDER BY loaded_at, line_count NULLS FIRST) AS line_count
FROM (SELECT DISTINCT * FROM deliveries)
WHERE partner_id IS NOT NULL AND file_name IS NOT NULL
GROUP BY partner_id, file_name

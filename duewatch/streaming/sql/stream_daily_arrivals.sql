-- The files, senders and lines of each landing day.
SELECT file_date, count(*) AS row_count, count(DISTINCT partner_id) AS senders,
    coalesce(sum(line_count), 0)::BIGINT AS total_lines,
    count(*) FILTER (loaded_at::DATE > file_date) AS late_rows, max(loaded_at) AS last_loaded_at
FROM deliveries
WHERE file_date IS NOT NULL
GROUP BY file_date

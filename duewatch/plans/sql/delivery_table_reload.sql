-- The control totals of a full load, the same for both of its copies.
SELECT unnest(['table', 'csv']) AS stored_as, count(*) AS row_count,
    count(*) FILTER (DATE '2026-07-15' - file_date <= 2) AS on_time_count,
    count(*) FILTER (DATE '2026-07-15' - file_date > 3) AS late_count,
    coalesce(sum(line_count), 0)::BIGINT AS total_lines,
    count(*) FILTER (tax_id LIKE '0%') AS zero_led_tax_ids
FROM deliveries

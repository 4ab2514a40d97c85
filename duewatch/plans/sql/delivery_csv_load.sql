-- Each export line as a typed row, or with the reason why it is rejected.
WITH records AS (
    SELECT *,
        coalesce(raw_line, '') IN ('', 'partner_id,tax_id,invoice_date,file_date,line_count,file_name') AS skipped,
        regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",\r\n]*),){6}') AS well_formed,
        [
            nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1)
        ] AS fields
    FROM delivery_csv_lines
),
lines AS (
    SELECT line_id, export_file, skipped, fields[1] AS partner_id, fields[2] AS tax_id,
        try_cast(fields[3] AS DATE) AS invoice_date, try_cast(fields[4] AS DATE) AS file_date,
        try_cast(fields[5] AS INT) AS line_count, fields[6] AS file_name,
        CASE
            WHEN skipped OR NOT well_formed THEN 'shape'
            WHEN list_bool_or([
                try_cast(f AS DATE) IS NULL OR f < '0001' OR NOT regexp_full_match(f, '\d{4}-\d\d-\d\d')
                FOR f IN fields[3:4] IF f IS NOT NULL
            ]) THEN 'date'
            WHEN fields[5] IS NOT NULL AND (line_count IS NULL OR NOT regexp_full_match(fields[5], '-?\d+'))
                THEN 'count'
        END AS reject_reason
    FROM records
)
SELECT * EXCLUDE (export_file, skipped) FROM lines WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT line_id, reject_reason FROM lines WHERE reject_reason IS NOT NULL AND NOT skipped

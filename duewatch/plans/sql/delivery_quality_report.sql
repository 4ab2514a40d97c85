-- The deliveries that break each of the eight rules.
WITH counts AS (
    SELECT count(*) AS all_rows,
        count(*) FILTER (partner_id IS NULL) AS no_partner,
        count(partner_id) FILTER (NOT partner_id IN (SELECT partner_id FROM partner_registry)) AS unregistered,
        count(*) FILTER (NOT regexp_full_match(coalesce(tax_id, ''), '[0-9]{14}')) AS bad_tax_id,
        count(*) FILTER (file_date IS NULL) AS no_file_date,
        count(*) FILTER (file_date > loaded_at::DATE) AS future_file_date,
        count(*) FILTER (invoice_date > file_date) AS invoice_after_file,
        count(*) FILTER (line_count IS NULL OR line_count < 0) AS bad_line_count,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM deliveries)) AS repeated_row
    FROM deliveries
)
SELECT rule_name, failed_rows, failed_rows / nullif(all_rows, 0) AS failed_share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE all_rows) INTO NAME rule_name VALUE failed_rows)

-- Files that are not named after their partner's base code and their landing day.
WITH first_rows AS (
    SELECT * FROM partner_registry QUALIFY row_number() OVER (PARTITION BY partner_id ORDER BY registry_pos) = 1
),
checked AS (
    SELECT partner_id, file_date, file_name,
        base_code || '_' || strftime(file_date, '%Y%m%d') || '.csv' AS expected_name
    FROM deliveries JOIN first_rows USING (partner_id)
)
SELECT *
FROM checked
WHERE expected_name IS NOT NULL
    AND (file_name IS NULL OR expected_name NOT IN (file_name, regexp_replace(file_name, '_[0-9]+\.csv$', '.csv')))

-- Branches of registered partners under a tax id that the registry does not give them.
WITH branches AS (
    SELECT *, regexp_replace(tax_id, '[^0-9]', '', 'g') AS digits,
        CASE WHEN length(digits) BETWEEN 1 AND 14 THEN lpad(digits, 14, '0') END AS normal
    FROM (
        SELECT partner_id, tax_id, count(*) AS row_count, max(file_date) AS last_file_date
        FROM deliveries
        GROUP BY ALL
    )
),
known AS (
    SELECT partner_id, registry_tax_id, regexp_replace(registry_tax_id, '[^0-9]', '', 'g') AS digits,
        CASE WHEN length(digits) BETWEEN 1 AND 14 THEN lpad(digits, 14, '0') END AS normal
    FROM partner_registry
)
SELECT partner_id, tax_id,
    CASE WHEN tax_id IS NULL THEN 'missing' WHEN bool_or(b.normal = k.normal) THEN 'format'
        WHEN bool_or(b.normal[:8] = k.normal[:8]) THEN 'branch' ELSE 'other' END AS kind,
    row_count, last_file_date
FROM branches b JOIN known k USING (partner_id)
GROUP BY partner_id, tax_id, row_count, last_file_date
HAVING count(*) FILTER (tax_id = registry_tax_id) = 0

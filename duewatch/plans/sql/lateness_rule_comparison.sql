-- The three lateness rules on every registered branch.
WITH branches AS (
    SELECT partner_id, tax_id, max(file_date) AS last_file_date FROM deliveries GROUP BY ALL
)
SELECT *,
    if(last_file_date < DATE '2026-07-10', 'late', 'on_time') AS business_rule,
    if(last_file_date >= DATE '2026-07-12', 'on_time', 'late') AS calendar_rule,
    CASE WHEN last_file_date >= DATE '2026-07-13' THEN 'on_time' WHEN last_file_date < DATE '2026-07-12' THEN 'late'
        ELSE 'neither' END AS setup_rule,
    business_rule = calendar_rule AND calendar_rule = setup_rule AS rules_agree
FROM branches
WHERE partner_id IN (SELECT partner_id FROM partner_registry)

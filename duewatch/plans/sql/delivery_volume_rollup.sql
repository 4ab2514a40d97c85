-- Files, partners and lines by owner and month, with all subtotals.
WITH first_rows AS (
    SELECT * FROM partner_registry QUALIFY row_number() OVER (PARTITION BY partner_id ORDER BY registry_pos) = 1
),
owned AS (
    SELECT partner_id, line_count, date_trunc('month', file_date)::DATE AS month_start,
        nullif(upper(regexp_replace(owner_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '') AS owner_name
    FROM deliveries JOIN first_rows USING (partner_id)
)
SELECT ['owner_month', 'owner', 'month', 'total'][grouping(owner_name, month_start) + 1] AS grain,
    owner_name, month_start, count(*) AS row_count, count(DISTINCT partner_id) AS partners,
    coalesce(sum(line_count), 0)::BIGINT AS total_lines
FROM owned
GROUP BY CUBE (owner_name, month_start)
HAVING count(*) > 0

-- Partners with unanswered notices on three days or more.
WITH first_rows AS (
    SELECT * FROM partner_registry QUALIFY row_number() OVER (PARTITION BY partner_id ORDER BY registry_pos) = 1
),
notices AS (
    SELECT DISTINCT *, meta.partner_id AS partner_id FROM notice_queue
),
loads AS (
    SELECT partner_id, max(loaded_at) AS last_loaded_at FROM deliveries GROUP BY ALL
)
SELECT partner_id, owner_name, last_loaded_at, count(DISTINCT created_at::DATE)::INT AS notice_days,
    min(created_at) AS first_notice_at, max(created_at) AS last_notice_at
FROM notices LEFT JOIN loads USING (partner_id) LEFT JOIN first_rows USING (partner_id)
WHERE partner_id IS NOT NULL AND meta.send_mode IS DISTINCT FROM 'Teste'
    AND (last_loaded_at IS NULL OR created_at > last_loaded_at)
GROUP BY ALL
HAVING notice_days >= 3

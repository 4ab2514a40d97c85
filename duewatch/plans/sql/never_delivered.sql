-- Registry rows whose partner has no dated file.
SELECT registry_pos, partner_id, partner_name, owner_name, count(loaded_at) AS undated_rows,
    if(count(loaded_at) = 0, 'no_deliveries', 'no_dated_delivery') AS reason
FROM partner_registry LEFT JOIN deliveries USING (partner_id)
GROUP BY ALL
HAVING count(file_date) = 0

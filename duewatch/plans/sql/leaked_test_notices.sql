-- Notices of runs outside production mode with recipients other than the test address.
WITH pieces AS (
    SELECT notice_id, run_id, send_mode, test_email,
        unnest(string_split(concat_ws(';', to_addr, cc_addr), ';')) AS piece
    FROM notice_queue JOIN sla_runs USING (run_id)
    WHERE send_mode IS DISTINCT FROM 'Producao'
),
recipients AS (
    SELECT *, lower(regexp_replace(piece, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS address FROM pieces
)
SELECT notice_id, run_id, send_mode, list_sort(list(DISTINCT address)) AS leaked_to
FROM recipients
WHERE contains(address, '@')
    AND address IS DISTINCT FROM lower(regexp_replace(test_email, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
GROUP BY ALL

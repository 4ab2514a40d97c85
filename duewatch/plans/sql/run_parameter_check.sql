-- The verdict on each scheduled run's settings, its cutoff and its banner texts.
WITH runs AS (
    SELECT *,
        CASE
            WHEN sla_days = 0 THEN run_date + if(isodow(run_date) < 6, 0, 8 - isodow(run_date))::INT
            WHEN sla_days BETWEEN 1 AND 260 THEN
                [d::DATE FOR d IN generate_series(run_date - 1, run_date - 370, -INTERVAL 1 DAY)
                    IF isodow(d) < 6][sla_days]
        END AS cutoff
    FROM sla_runs
)
SELECT run_id,
    CASE
        WHEN send_mode IS NULL OR send_mode NOT IN ('Teste', 'Producao') THEN 'bad_mode'
        WHEN sla_days IS NULL OR sla_days NOT BETWEEN 0 AND 260 THEN 'bad_limit'
        WHEN send_mode = 'Teste' AND test_email IS NULL THEN 'no_test_address'
        ELSE 'ok'
    END AS verdict,
    cutoff, strftime(cutoff, '%d/%m/%Y') AS cutoff_text, dayname(run_date) AS weekday_name,
    strftime(started_at, '%d/%m/%Y %H:%M:%S') AS started_text
FROM runs

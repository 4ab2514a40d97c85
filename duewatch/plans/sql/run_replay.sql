-- The late branches of every past run, from the rows loaded when it started.
WITH runs AS (
    SELECT *,
        CASE
            WHEN sla_days = 0 THEN run_date + if(isodow(run_date) < 6, 0, 8 - isodow(run_date))::INT
            WHEN sla_days BETWEEN 1 AND 260 THEN
                [d::DATE FOR d IN generate_series(run_date - 1, run_date - 370, -INTERVAL 1 DAY)
                    IF isodow(d) < 6][sla_days]
        END AS cutoff
    FROM sla_runs
),
monitored AS (
    SELECT partner_id FROM partner_registry EXCEPT SELECT partner_id FROM sla_exemptions
),
seen AS (
    SELECT run_id, run_date, partner_id, tax_id, max(file_date) AS last_file_date
    FROM deliveries JOIN monitored USING (partner_id) JOIN runs ON loaded_at <= started_at
    GROUP BY run_id, run_date, cutoff, partner_id, tax_id
    HAVING last_file_date < cutoff
)
SELECT run_id, partner_id, tax_id, last_file_date,
    (len([d FOR d IN generate_series(last_file_date, run_date, INTERVAL 1 DAY) IF isodow(d) < 6]) - 1)::INT AS days_late
FROM seen ANTI JOIN run_skips USING (partner_id, run_date)

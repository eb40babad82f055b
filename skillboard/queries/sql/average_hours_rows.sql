-- The average hours between the `snapshots` of the `run`'s month.
WITH metrics AS (FROM {{qualified_snapshots}})
SELECT nickname AS nombre_jugador,
    round((sum(interval_hours) / count(*))::VARCHAR::DECIMAL(38, 17), 2)::DOUBLE
        AS avg_horas_jugadas_ult_mes
FROM {{snapshot_intervals}}
WHERE periodo = (SELECT strftime(as_of - 1, '%Y%m')::INT FROM run)
GROUP BY nickname

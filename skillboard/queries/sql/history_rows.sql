-- The closing figures in `snapshots` of the `run`'s history months, newest first.
WITH qualified AS (FROM {{qualified_snapshots}}), closings AS (
    SELECT nickname, periodo, sum(kda) AS kda, sum(shot_acc_ratio) AS accuracy,
        sum(headshot_acc_ratio) AS headshot_rate,
        round(sum(dps)::VARCHAR::DECIMAL(38, 17), 2)::DOUBLE AS damage
    FROM qualified
    JOIN {{history_bounds}} ON periodo BETWEEN history_from AND history_to
    GROUP BY nickname, periodo, fecha_proceso
    QUALIFY fecha_proceso = max(fecha_proceso) OVER (PARTITION BY nickname, periodo)
), lists AS (
    SELECT nickname,
        list(kda ORDER BY periodo DESC) AS kdas,
        list(damage ORDER BY periodo DESC) AS damages,
        list(accuracy ORDER BY periodo DESC) AS accuracies,
        list(headshot_rate ORDER BY periodo DESC) AS headshot_rates
    FROM closings
    GROUP BY nickname
)
SELECT nickname AS nombre_jugador,
    coalesce(kdas[1], 0) AS kda_mes_1,
    coalesce(kdas[2], 0) AS kda_mes_2,
    coalesce(kdas[3], 0) AS kda_mes_3,
    coalesce(damages[1], 0) AS dps_mes_1,
    coalesce(damages[2], 0) AS dps_mes_2,
    coalesce(damages[3], 0) AS dps_mes_3,
    coalesce(accuracies[1], 0) AS efectividad_disparos_mes_1,
    coalesce(accuracies[2], 0) AS efectividad_disparos_mes_2,
    coalesce(accuracies[3], 0) AS efectividad_disparos_mes_3,
    coalesce(headshot_rates[1], 0) AS efectividad_headshots_mes1,
    coalesce(headshot_rates[2], 0) AS efectividad_headshots_mes2,
    coalesce(headshot_rates[3], 0) AS efectividad_headshots_mes3
FROM (SELECT DISTINCT nickname FROM qualified)
LEFT JOIN lists USING (nickname)

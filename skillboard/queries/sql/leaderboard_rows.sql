-- The leaderboard of `snapshots` for the `run`.
WITH latest AS (
    FROM {{qualified_snapshots}}
    QUALIFY fecha_proceso = max(fecha_proceso) OVER (PARTITION BY nickname)
)
SELECT rank() OVER (ORDER BY score DESC NULLS LAST) AS position,
    nickname AS nombre_jugador,
    round(wins_per_hour::VARCHAR::DECIMAL(38, 17), 2)::DOUBLE AS partidas_ganadas_por_hora,
    round(points_per_minute::VARCHAR::DECIMAL(38, 17), 2)::DOUBLE AS puntos_por_minuto,
    round(kills_per_minute::VARCHAR::DECIMAL(38, 17), 2)::DOUBLE AS kills_por_minuto,
    kda,
    round(dps::VARCHAR::DECIMAL(38, 17), 2)::DOUBLE AS dps,
    round(shot_acc_ratio::VARCHAR::DECIMAL(38, 17), 2)::DOUBLE AS efectividad_disparos,
    round(headshot_acc_ratio::VARCHAR::DECIMAL(38, 17), 2)::DOUBLE AS efectividad_headshots,
    round(score::VARCHAR::DECIMAL(38, 17), 3)::DOUBLE AS calificacion,
    (SELECT max(fecha_proceso) FROM latest) AS fecha_actualizacion
FROM latest

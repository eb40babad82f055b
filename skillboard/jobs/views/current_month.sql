-- The leaderboard. A view cannot sample the scores first, so they are cut into fixed bands on a
-- logarithmic scale. Distinct scores are ranked in their band; only band sizes meet in one task.
WITH latest AS (
    SELECT snapshots.*
    FROM rated_snapshots AS snapshots
    JOIN qualified_players AS players
        ON snapshots.nickname = players.nickname AND fecha_proceso = latest_date
), scores AS (
    SELECT score, floor(asinh(score) * 1000) AS band,
        count(*) AS tied, max(fecha_proceso) AS newest_date
    FROM latest
    GROUP BY score
), bands AS (
    SELECT band,
        sum(sum(tied)) OVER (ORDER BY band DESC) - sum(tied) AS before_band,
        max(max(newest_date)) OVER () AS updated
    FROM scores
    GROUP BY band
), in_band AS (
    SELECT score, band, sum(tied) OVER (PARTITION BY band ORDER BY score DESC) - tied AS ahead
    FROM scores
)
SELECT before_band + ahead + 1 AS position,
    nickname AS nombre_jugador,
    round(wins_per_hour, 2) AS partidas_ganadas_por_hora,
    round(points_per_minute, 2) AS puntos_por_minuto,
    round(kills_per_minute, 2) AS kills_por_minuto,
    kda,
    round(dps, 2) AS dps,
    round(shot_acc_ratio, 2) AS efectividad_disparos,
    round(headshot_acc_ratio, 2) AS efectividad_headshots,
    round(latest.score, 3) AS calificacion,
    updated AS fecha_actualizacion
FROM in_band
JOIN bands ON in_band.band <=> bands.band
JOIN latest ON latest.score <=> in_band.score

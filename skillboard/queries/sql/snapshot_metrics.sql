-- The rows of `snapshots` with their month, day, play time, rates and score.
SELECT *,
    (fecha_proceso // 100)::INT AS periodo,
    strptime(fecha_proceso::VARCHAR, '%Y%m%d')::DATE AS day,
    days_played * 24 + hours_played AS whole_hours,
    whole_hours * 60 + minutes_played AS play_minutes,
    games_won / nullif(minutes_played / 60 + hours_played + days_played * 24, 0) AS wins_per_hour,
    points / nullif(play_minutes, 0) AS points_per_minute,
    kills / nullif(play_minutes, 0) AS kills_per_minute,
    dmg_done / nullif(play_minutes * 60, 0) AS dps,
    (shot_acc_ratio * 0.5 + headshot_acc_ratio * 3 + kda * 10 + dps
        + points_per_minute * 0.5 + kills_per_minute * 0.5) / 10 AS score
FROM snapshots

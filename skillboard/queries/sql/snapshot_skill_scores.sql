SELECT nickname, fecha_proceso, list_position, play_minutes, wins_per_hour, points_per_minute,
    kills_per_minute, dps, score
FROM {{curated_metrics}}

SELECT periodo, nickname,
    rank() OVER (PARTITION BY periodo ORDER BY score DESC NULLS LAST) AS position,
    points, play_minutes, kda, shot_acc_ratio, headshot_acc_ratio, wins_per_hour,
    points_per_minute, kills_per_minute, dps, score
FROM {{closing_snapshots}}
WHERE qualified

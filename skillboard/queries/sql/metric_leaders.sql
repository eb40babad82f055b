SELECT periodo, metric, nickname,
    rank() OVER (PARTITION BY periodo, metric ORDER BY metric_value DESC) AS place,
    metric_value
FROM {{monthly_leaderboards}}
UNPIVOT (metric_value FOR metric IN (score, kda, dps, shot_acc_ratio, headshot_acc_ratio,
    wins_per_hour, points_per_minute, kills_per_minute))
QUALIFY place <= 10

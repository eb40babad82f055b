SELECT periodo, nickname,
    cume_dist() OVER (PARTITION BY periodo ORDER BY score) AS score_pct,
    cume_dist() OVER (PARTITION BY periodo ORDER BY kda) AS kda_pct,
    cume_dist() OVER (PARTITION BY periodo ORDER BY dps) AS dps_pct,
    cume_dist() OVER (PARTITION BY periodo ORDER BY shot_acc_ratio) AS accuracy_pct,
    cume_dist() OVER (PARTITION BY periodo ORDER BY headshot_acc_ratio) AS headshot_pct,
    cume_dist() OVER (PARTITION BY periodo ORDER BY kills_per_minute) AS pace_pct
FROM {{monthly_leaderboards}}
WHERE score IS NOT NULL

SELECT nickname, fecha_proceso,
    coalesce(day - lag(day) OVER in_month, day(day))::INT AS days_covered,
    points - lag(points, 1, 0) OVER in_month AS points_gain,
    kills - lag(kills, 1, 0) OVER in_month AS kills_gain,
    assists - lag(assists, 1, 0) OVER in_month AS assists_gain,
    deaths - lag(deaths, 1, 0) OVER in_month AS deaths_gain,
    dmg_done - lag(dmg_done, 1, 0) OVER in_month AS damage_gain,
    play_minutes - lag(play_minutes, 1, 0) OVER in_month AS minutes_gain
FROM {{daily_snapshots}}
WINDOW in_month AS (PARTITION BY nickname, periodo ORDER BY day)

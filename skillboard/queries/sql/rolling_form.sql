SELECT nickname, fecha_proceso, count(*) OVER week AS snapshots_7d,
    (sum(coalesce(kills_gain, 0)) OVER week)::BIGINT AS kills_7d,
    (sum(coalesce(assists_gain, 0)) OVER week)::BIGINT AS assists_7d,
    (sum(coalesce(deaths_gain, 0)) OVER week)::BIGINT AS deaths_7d,
    (sum(coalesce(minutes_gain, 0)) OVER week)::BIGINT AS minutes_7d,
    if(deaths_7d > 0, (kills_7d + assists_7d) / deaths_7d, NULL) AS kda_7d,
    if(minutes_7d > 0, kills_7d / minutes_7d, NULL) AS kills_per_minute_7d
FROM {{daily_gains}}
WINDOW week AS (
    PARTITION BY nickname ORDER BY strptime(fecha_proceso::VARCHAR, '%Y%m%d')
    RANGE INTERVAL 6 DAY PRECEDING
)

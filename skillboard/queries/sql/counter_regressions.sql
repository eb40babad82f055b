SELECT nickname, fecha_proceso, counter_name,
    lag(fecha_proceso) OVER by_date AS previous_date,
    lag(current_value) OVER by_date AS previous_value,
    current_value
FROM {{daily_snapshots}}
UNPIVOT (current_value FOR counter_name IN (
    games_won, kills, assists, deaths, headshots, hits, shots, dmg_done))
WINDOW by_date AS (PARTITION BY nickname, periodo, counter_name ORDER BY fecha_proceso)
QUALIFY current_value < previous_value

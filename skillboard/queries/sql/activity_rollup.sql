WITH labelled AS (
    SELECT *, (fecha_proceso // 100)::VARCHAR AS month,
        isodow(strptime(fecha_proceso::VARCHAR, '%Y%m%d'))::VARCHAR AS weekday
    FROM {{daily_gains}}
)
SELECT coalesce(month, 'all') AS month_label, coalesce(weekday, 'all') AS weekday_label,
    count(*) AS player_days, count(DISTINCT nickname) AS players,
    sum(if(minutes_gain > 0, minutes_gain, 0))::BIGINT AS minutes_total,
    sum(if(kills_gain > 0, kills_gain, 0))::BIGINT AS kills_total
FROM labelled
GROUP BY CUBE (month, weekday)
HAVING count(*) > 0

-- The hours between each row of `metrics` and the one before it in the player's month.
SELECT *,
    whole_hours + (minutes_played > 30)::INT - lag(whole_hours, 1, 0) OVER (
        PARTITION BY nickname, periodo ORDER BY fecha_proceso, whole_hours
    ) AS interval_hours
FROM metrics
WHERE nickname IS NOT NULL

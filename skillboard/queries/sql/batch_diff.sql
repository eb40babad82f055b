WITH typed AS (FROM {{typed_raw_rows}}), steps AS (
    SELECT fecha_proceso, lag(fecha_proceso) OVER (ORDER BY fecha_proceso) AS previous_date
    FROM typed
    GROUP BY fecha_proceso
    QUALIFY previous_date IS NOT NULL
), states AS (
    SELECT DISTINCT fecha_proceso AS day, nickname,
        [points, kills, assists, deaths]::VARCHAR AS state
    FROM typed
    WHERE nickname IS NOT NULL
)
SELECT fecha_proceso, nickname, previous_date,
    CASE WHEN count(earlier.day) = 0 THEN 'new' WHEN count(later.day) = 0 THEN 'gone'
        ELSE 'changed' END AS change_kind,
    count(*) - count(earlier.day) AS states_added,
    count(*) - count(later.day) AS states_removed
FROM (FROM states JOIN steps ON day = fecha_proceso) AS later
FULL JOIN (FROM states JOIN steps ON day = previous_date) AS earlier
    USING (fecha_proceso, previous_date, nickname, state)
GROUP BY ALL
HAVING states_added + states_removed > 0

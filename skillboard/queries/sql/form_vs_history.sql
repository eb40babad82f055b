WITH cells AS (
    FROM {{closing_snapshots}}
    UNPIVOT INCLUDE NULLS (value FOR metric IN (kda, dps, shot_acc_ratio, headshot_acc_ratio))
)
SELECT now.nickname, now.metric, now.value AS current_value, avg(past.value) AS baseline,
    count(past.value)::INT AS months_used, now.value / nullif(baseline, 0) AS form_ratio
FROM cells AS now
LEFT JOIN cells AS past
    ON past.nickname = now.nickname AND past.metric = now.metric
    AND past.periodo BETWEEN 202412 AND 202502
WHERE now.periodo = 202503 AND now.qualified
GROUP BY now.nickname, now.metric, now.value

SELECT nickname,
    min(fecha_proceso) FILTER (whole_hours >= 5) AS qualified_on,
    max(whole_hours) AS max_hours,
    count(DISTINCT fecha_proceso) AS snapshot_days
FROM {{curated_metrics}}
WHERE periodo = 202503 AND nickname IS NOT NULL
GROUP BY nickname
HAVING max_hours >= 5

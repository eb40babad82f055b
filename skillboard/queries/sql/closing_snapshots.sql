-- Each player's last row of each month, with its metrics.
SELECT *
FROM {{daily_snapshots}}
JOIN (
    SELECT nickname, periodo, max(whole_hours) >= 5 AS qualified
    FROM {{curated_metrics}}
    GROUP BY ALL
) USING (nickname, periodo)
QUALIFY fecha_proceso = max(fecha_proceso) OVER (PARTITION BY nickname, periodo)

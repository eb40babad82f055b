WITH metrics AS (FROM {{curated_metrics}})
SELECT periodo, nickname, count(*) AS snapshot_count, max(fecha_proceso) AS last_date,
    round((sum(interval_hours) / count(*))::VARCHAR::DECIMAL(38, 17), 2)::DOUBLE AS avg_hours
FROM {{snapshot_intervals}}
GROUP BY periodo, nickname

WITH backup AS (SELECT * EXCLUDE (file_path) FROM {{backup_rows}}),
raw AS (SELECT nullif(COLUMNS(*), '') FROM raw_players),
sides AS (
    SELECT fecha_proceso, 'backup' AS side FROM backup
    UNION ALL
    SELECT fecha_proceso, 'raw' FROM raw
    UNION ALL
    SELECT fecha_proceso, 'both' FROM (FROM backup INTERSECT ALL FROM raw)
)
SELECT fecha_proceso,
    count(*) FILTER (side = 'backup') AS backup_rows,
    count(*) FILTER (side = 'raw') AS raw_rows,
    count(*) FILTER (side = 'both') AS matched_rows,
    backup_rows - matched_rows AS only_backup,
    raw_rows - matched_rows AS only_raw
FROM sides
GROUP BY fecha_proceso

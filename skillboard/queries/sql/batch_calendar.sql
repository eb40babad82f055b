WITH sightings AS (
    SELECT 1 AS source, strptime(fecha_proceso::VARCHAR, '%Y%m%d')::DATE AS day FROM cur_players
    UNION ALL
    SELECT 2, strptime(fecha_proceso, '%Y%m%d')::DATE FROM raw_players
    UNION ALL
    SELECT 3, try_strptime(regexp_extract(file_path, 'players_(\d{8})\.csv$', 1), '%Y%m%d')::DATE
    FROM backup_files
    UNION ALL
    SELECT 4, run_date - 1 FROM board_pages
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM sightings
)
SELECT snapshot_date,
    count(*) FILTER (source = 1) AS cur_rows,
    count(*) FILTER (source = 2) AS raw_rows,
    count(*) FILTER (source = 3) AS backup_count,
    count(*) FILTER (source = 4) AS fetch_count,
    coalesce(['curated', 'raw', 'backup', 'fetched'][min(source)], 'lost') AS stage
FROM calendar
LEFT JOIN sightings ON day = snapshot_date
GROUP BY snapshot_date

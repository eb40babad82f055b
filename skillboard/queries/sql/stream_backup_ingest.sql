SELECT file_path,
    nullif(regexp_extract(file_path, 'players_(\d{8})\.csv$', 1), '') AS file_date,
    count(*) FILTER (is_good) AS good_lines,
    count(*) FILTER (NOT is_good) AS bad_lines,
    CASE
        WHEN file_date IS NULL THEN 'ignored'
        WHEN unreadable THEN 'unreadable'
        WHEN bad_lines > 0 THEN 'damaged'
        WHEN good_lines = 0 THEN 'empty'
        ELSE 'complete'
    END AS file_state
FROM (SELECT file_path, csv_text IS NULL AS unreadable FROM backup_files)
LEFT JOIN {{backup_lines}} USING (file_path)
GROUP BY file_path, unreadable

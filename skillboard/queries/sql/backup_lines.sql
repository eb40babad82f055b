-- The data lines of the backup files, each with its fields and whether it is good.
WITH lines AS (
    SELECT file_path, regexp_extract(file_path, 'players_(\d{8})\.csv$', 1) AS file_date,
        unnest(regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r\n|\n|\r'))
            AS line
    FROM backup_files
), pieces AS (
    SELECT *, regexp_extract_all(line || '|', '("(?:[^"]|"")*"|[^"|][^|]*|)\|', 1) AS pieces
    FROM lines
    WHERE file_date != '' AND line != '' AND NOT starts_with(line, 'POSITION|')
)
SELECT file_path,
    list_transform(pieces, lambda piece:
        nullif(if(piece LIKE '"%', replace(piece[2:-2], '""', '"'), piece), '')) AS fields,
    coalesce(array_to_string(pieces, '|') = line AND len(fields) = 14 AND fields[14] = file_date,
        false) AS is_good
FROM pieces

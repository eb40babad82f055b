-- The good lines of the backup files as raw rows.
SELECT file_path, fields[1] AS list_position, fields[2] AS cs_nick, fields[3] AS points,
    fields[4] AS games_won, fields[5] AS kills, fields[6] AS assists, fields[7] AS deaths,
    fields[8] AS hs, fields[9] AS hits, fields[10] AS shots, fields[11] AS accuaracy,
    fields[12] AS damage, fields[13] AS time_played, fields[14] AS fecha_proceso
FROM {{backup_lines}}
WHERE is_good

WITH typed AS (FROM {{typed_raw_rows}})
SELECT typed.*
FROM typed
ANTI JOIN cur_players USING (nickname, points, kills, assists, deaths)
WHERE fecha_proceso = (SELECT max(fecha_proceso) FROM typed)

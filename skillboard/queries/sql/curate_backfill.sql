WITH typed AS (FROM {{typed_raw_rows}})
SELECT typed.*
FROM typed
ANTI JOIN cur_players USING (nickname, points, kills, assists, deaths)
WHERE NOT EXISTS (
    FROM typed AS earlier
    WHERE earlier.nickname = typed.nickname AND earlier.points = typed.points
        AND earlier.kills = typed.kills AND earlier.assists = typed.assists
        AND earlier.deaths = typed.deaths AND earlier.fecha_proceso < typed.fecha_proceso
)

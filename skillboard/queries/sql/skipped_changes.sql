WITH typed AS (SELECT *, row_number() OVER () AS row_id FROM {{typed_raw_rows}}), matches AS (
    SELECT row_id, nickname, r.fecha_proceso, r.list_position, c.fecha_proceso AS matched_date,
        r.fecha_proceso // 100 = c.fecha_proceso // 100 AS same_month,
        [r.games_won, r.headshots, r.hits, r.shots, r.dmg_done, r.days_played, r.hours_played,
            r.minutes_played] IS NOT DISTINCT FROM
        [c.games_won, c.headshots, c.hits, c.shots, c.dmg_done, c.days_played, c.hours_played,
            c.minutes_played] AS same_totals
    FROM typed AS r
    JOIN cur_players AS c USING (nickname, points, kills, assists, deaths)
)
SELECT nickname, fecha_proceso, list_position, max(matched_date) AS matched_date,
    if(bool_or(same_month), 'other_stats', 'other_month') AS reason
FROM matches
GROUP BY row_id, nickname, fecha_proceso, list_position
HAVING NOT bool_or(same_month AND same_totals)

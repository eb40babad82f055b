WITH RECURSIVE states AS (
    SELECT DISTINCT nickname, fecha_proceso // 100 AS periodo, points, kills, assists, deaths,
        hits, shots, dmg_done
    FROM cur_players
    WHERE nickname NOT IN ('', 'Player') AND kills >= 20
), links AS (
    SELECT DISTINCT a.nickname, b.nickname AS other
    FROM states AS a
    JOIN states AS b USING (periodo, points, kills, assists, deaths, hits, shots, dmg_done)
    WHERE a.nickname != b.nickname
), reach AS (
    SELECT nickname, nickname AS other FROM links
    UNION
    SELECT reach.nickname, links.other FROM reach JOIN links ON links.nickname = reach.other
), last_dates AS (
    SELECT nickname AS other, max(fecha_proceso) AS last_seen FROM cur_players GROUP BY nickname
)
SELECT nickname, min(other) AS identity_name, count(*) AS name_count,
    first(other ORDER BY last_seen DESC, other) AS latest_name
FROM reach
JOIN last_dates USING (other)
GROUP BY nickname

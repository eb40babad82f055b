WITH boards AS (SELECT periodo, nickname, position FROM {{monthly_leaderboards}}), earlier AS (
    SELECT periodo + if(periodo % 100 = 12, 89, 1) AS periodo, nickname,
        position AS previous_position
    FROM boards
)
SELECT periodo, nickname, position, previous_position,
    previous_position - position AS places_gained,
    CASE
        WHEN previous_position IS NULL THEN 'entered'
        WHEN position IS NULL THEN 'left'
        WHEN places_gained > 0 THEN 'up'
        WHEN places_gained < 0 THEN 'down'
        ELSE 'same'
    END AS movement
FROM boards
FULL JOIN earlier USING (periodo, nickname)
WHERE periodo IN (SELECT periodo FROM boards)

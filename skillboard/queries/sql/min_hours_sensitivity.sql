SELECT periodo, min_hours,
    count(DISTINCT nickname) AS listed_players,
    count(DISTINCT nickname) FILTER (whole_hours >= min_hours) AS qualified_count,
    qualified_count / listed_players AS qualified_share
FROM (SELECT *, unnest([0, 1, 2, 5, 10, 20, 50]) AS min_hours FROM {{curated_metrics}})
WHERE nickname IS NOT NULL
GROUP BY periodo, min_hours

WITH run AS (SELECT DATE '2025-03-19' AS as_of),
    snapshots AS (FROM cur_players)
FROM {{average_hours_rows}}

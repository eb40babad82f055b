WITH slices AS (
    SELECT time_played, count(*) AS row_count,
        left(time_played, 2) AS opening,
        substr(time_played, instr(time_played, ',') + 1, 3) AS after_comma,
        substr(time_played, instr(time_played, 'y') + 1, 3) AS after_y
    FROM raw_players
    GROUP BY time_played
), numbers AS (
    SELECT time_played, row_count,
        coalesce(TRY_CAST(regexp_extract(
            COLUMNS('opening|after_comma|after_y'), '^[[:space:]]*([+-]?[0-9]+)', 1
        ) AS BIGINT), 0)
    FROM slices
)
SELECT time_played,
    if(time_played LIKE '%día%', opening, 0) AS days_played,
    if(time_played LIKE '%hora%',
        if(time_played LIKE '%,%', after_comma, if(time_played LIKE '%día%', after_y, opening)),
        0) AS hours_played,
    if(time_played LIKE '%minuto%', after_y, 0) AS minutes_played,
    row_count
FROM numbers

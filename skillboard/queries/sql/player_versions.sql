SELECT nickname, day AS valid_from,
    least(lead(day) OVER by_date - 1, last_day(day)) AS valid_to,
    (row_number() OVER by_date)::INT AS version_no,
    day = max(day) OVER (PARTITION BY nickname) AS is_latest,
    points, kills, assists, deaths
FROM {{daily_snapshots}}
WINDOW by_date AS (PARTITION BY nickname ORDER BY day)

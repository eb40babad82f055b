WITH winners AS (FROM {{daily_snapshots}}), calendar AS (
    SELECT nickname, unnest(generate_series(
        min(day), least(last_day(min(day)), (SELECT max(day) FROM {{curated_metrics}})),
        INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM winners
    GROUP BY nickname, periodo
)
SELECT snapshot_date, calendar.nickname, day AS source_date, points, kills, assists, deaths,
    rank() OVER (PARTITION BY snapshot_date ORDER BY points DESC NULLS LAST) AS points_position
FROM calendar
ASOF JOIN winners ON calendar.nickname = winners.nickname AND snapshot_date >= day

WITH picks AS (
    SELECT nickname, score, row_number() OVER (ORDER BY score DESC, nickname) AS pick_no,
        nullif(count(*) OVER () // 5, 0) AS teams
    FROM {{monthly_leaderboards}}
    WHERE periodo = 202503 AND score IS NOT NULL
), drafted AS (
    SELECT nickname, score, pick_no,
        if(pick_no <= 5 * teams, (pick_no - 1) // teams + 1, NULL)::INT AS round_no,
        if(round_no % 2 = 1, pick_no - (round_no - 1) * teams, round_no * teams - pick_no + 1)
            AS team_no
    FROM picks
)
SELECT *, if(team_no IS NULL, NULL, sum(score) OVER (PARTITION BY team_no)) AS team_score
FROM drafted

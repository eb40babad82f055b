WITH weighted AS (
    SELECT *, unnest([
        {name: 'standard', w: [0.5, 3, 10, 1, 0.5, 0.5]},
        {name: 'four_terms', w: [0.5, 3, 10, 1, 0, 0]},
        {name: 'aim', w: [1, 6, 10, 1, 0.5, 0.5]},
        {name: 'pace', w: [0.5, 3, 10, 2, 1, 1]}
    ]) AS choice
    FROM {{monthly_leaderboards}}
    WHERE periodo = 202503 AND score IS NOT NULL
), scores AS (
    SELECT choice.name AS weight_set, nickname, position AS standard_position,
        (shot_acc_ratio * choice.w[1] + headshot_acc_ratio * choice.w[2] + kda * choice.w[3]
            + dps * choice.w[4] + points_per_minute * choice.w[5]
            + kills_per_minute * choice.w[6]) / 10 AS score
    FROM weighted
)
SELECT weight_set, nickname, score,
    rank() OVER (PARTITION BY weight_set ORDER BY score DESC) AS position,
    standard_position - position AS places_gained
FROM scores

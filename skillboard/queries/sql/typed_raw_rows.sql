-- The raw rows in the curated schema.
WITH texts AS (
    SELECT cs_nick, accuaracy, time_played, list_position, games_won, fecha_proceso,
        replace(COLUMNS('^(points|kills|assists|deaths|hs|hits|shots|damage)$'), '.', '')
    FROM raw_players
), digits AS (
    SELECT cs_nick, accuaracy, time_played, regexp_extract(
        COLUMNS(* EXCLUDE (cs_nick, accuaracy, time_played)), '^[[:space:]]*([+-]?[0-9]+)', 1)
    FROM texts
), numbers AS (
    SELECT cs_nick, accuaracy, time_played, list_transform(
        [COLUMNS(* EXCLUDE (cs_nick, accuaracy, time_played))],
        lambda d: CASE
            WHEN d = '' THEN 0
            WHEN TRY_CAST(d AS BIGINT) IS NOT NULL THEN TRY_CAST(d AS BIGINT)
            WHEN d LIKE '-%' THEN -9223372036854775807 - 1
            WHEN d IS NOT NULL THEN 9223372036854775807
        END)[1]
    FROM digits
), ratios AS (
    SELECT *,
        (kills::DOUBLE + assists) / nullif(deaths, 0) AS kda,
        hs::DOUBLE * 100 / nullif(shots, 0) AS headshot_rate,
        damage::DOUBLE / nullif(hits, 0) AS per_hit,
        regexp_extract(replace(replace(accuaracy, ',', '.'), '%', ''),
            '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS accuracy
    FROM numbers
)
SELECT list_position, cs_nick AS nickname, points, games_won, kills, assists, deaths,
    round(kda::VARCHAR::DECIMAL(38, 17), 2)::DOUBLE AS kda,
    hs AS headshots, hits, shots,
    if(accuracy = '', 0, TRY_CAST(accuracy AS DOUBLE)) AS shot_acc_ratio,
    round(headshot_rate::VARCHAR::DECIMAL(38, 17), 2)::DOUBLE AS headshot_acc_ratio,
    damage AS dmg_done,
    round(per_hit::VARCHAR::DECIMAL(38, 17), 2)::DOUBLE AS dmg_per_hit,
    days_played, hours_played, minutes_played, fecha_proceso
FROM ratios
JOIN {{parse_play_time}} AS times ON ratios.time_played IS NOT DISTINCT FROM times.time_played

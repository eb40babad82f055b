WITH readings AS (
    SELECT fecha_proceso, list_position, cs_nick, 'games_won' AS field_name, games_won AS raw_text,
        TRY_CAST(regexp_extract(games_won, '^[[:space:]]*([+-]?\d+)', 1) AS HUGEINT)
            AS standard_value,
        TRY_CAST(regexp_extract(replace(games_won, '.', ''), '^[[:space:]]*([+-]?\d+)', 1)
            AS HUGEINT) AS corrected_value
    FROM raw_players
    UNION ALL
    SELECT fecha_proceso, list_position, cs_nick, 'play_minutes', time_played,
        days_played * 1440 + hours_played * 60 + minutes_played,
        list_sum(list_transform(
            regexp_extract_all(strip_accents(lower(time_played)),
                '\d+[[:space:]\pZ\x85]*(semana|dia|hora|minuto)'),
            lambda term: regexp_extract(term, '\d+')::HUGEINT * CASE regexp_extract(term, '[a-z]+')
                WHEN 'semana' THEN 10080 WHEN 'dia' THEN 1440 WHEN 'hora' THEN 60 ELSE 1 END))
    FROM raw_players
    JOIN {{parse_play_time}} USING (time_played)
), clamped AS (
    SELECT * EXCLUDE (standard_value, corrected_value),
        greatest(least(coalesce(COLUMNS('_value$'), 0), 9223372036854775807),
            -9223372036854775808)::BIGINT
    FROM readings
)
FROM clamped
WHERE standard_value != corrected_value

WITH cells AS (
    FROM (SELECT *, cs_nick AS nickname FROM raw_players)
    UNPIVOT INCLUDE NULLS (bad_value FOR column_name IN (
        COLUMNS(* EXCLUDE (fecha_proceso, list_position, nickname))))
)
SELECT fecha_proceso, list_position, nickname AS cs_nick, column_name, bad_value,
    CASE WHEN bad_value IS NULL THEN 'null' WHEN bad_value = '' THEN 'empty' ELSE 'format' END
        AS fault
FROM cells
WHERE CASE column_name
    WHEN 'cs_nick' THEN bad_value != ''
    WHEN 'points' THEN regexp_full_match(bad_value, '-?(\d+|\d{1,3}(\.\d{3})+)')
    WHEN 'accuaracy' THEN regexp_full_match(bad_value, '\d+,\d\d%')
        AND TRY_CAST(replace(bad_value[:-2], ',', '.') AS DOUBLE) <= 100
    WHEN 'time_played' THEN regexp_full_match(bad_value,
        '\d+ días?( y \d+ (hora|minuto)s?)?|\d+ (hora|minuto)s?'
        || '|(\d+ días?, )?\d+ horas? y \d+ minutos?')
    ELSE regexp_full_match(bad_value, '\d+|\d{1,3}(\.\d{3})+')
END IS NOT TRUE

SELECT (fecha_proceso // 100)::INT AS periodo, nickname, fecha_proceso AS qualified_on,
    days_played * 24 + hours_played AS hours_then
FROM {{typed_raw_rows}}
WHERE nickname IS NOT NULL AND hours_then >= 5
QUALIFY row_number() OVER (
    PARTITION BY periodo, nickname ORDER BY qualified_on, hours_then DESC
) = 1

-- The day period of each hour.
SELECT
    hora,
    CASE
        WHEN hora IN (6, 7, 8, 9) THEN 'pico_manha'
        WHEN hora IN (17, 18, 19, 20) THEN 'pico_tarde'
        ELSE 'fora_pico'
    END AS periodo_dia
FROM range(24) AS hours(hora)

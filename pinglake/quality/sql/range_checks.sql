WITH limits(column_name, low, high) AS (
    VALUES ('direcao', 0, 360), ('latitude', -90, 90), ('longitude', -180, 180), ('ignicao', 0, 1),
        ('velocidade', 0, NULL), ('hodometro', 0, NULL), ('capacidade_pe', 0, NULL),
        ('capacidade_sentado', 0, NULL), ('delay_segundos', 0, NULL)
), numbers AS (
    FROM ${base_build} UNPIVOT INCLUDE NULLS (number FOR column_name IN (
        direcao, latitude, longitude, ignicao, velocidade, hodometro, capacidade_pe,
        capacidade_sentado, delay_segundos))
)
SELECT
    data_gps, column_name,
    count(number) AS checked,
    count(*) FILTER (number < low) AS too_low,
    count(*) FILTER (number > high) AS too_high,
    min(number) AS lowest, max(number) AS highest,
    too_low + too_high = 0 AS passed
FROM numbers JOIN limits USING (column_name)
GROUP BY 1, 2

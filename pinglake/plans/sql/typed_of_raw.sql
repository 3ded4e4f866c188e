-- Strict typing of a relation `raw`; its other columns come first.
WITH forms AS (
    SELECT
        *,
        '^\s*([+-]?\d+)\s*$' AS whole,
        '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$' AS fractional,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d' AS moment
    FROM raw
)
SELECT
    * EXCLUDE (whole, fractional, moment, timestamp_captura) REPLACE (
        nullif(id_veiculo, '') AS id_veiculo,
        try_cast(regexp_extract(linha, whole, 1) AS BIGINT) AS linha,
        try_cast(regexp_extract(latitude, fractional, 1) AS DOUBLE) AS latitude,
        try_cast(regexp_extract(longitude, fractional, 1) AS DOUBLE) AS longitude,
        CASE WHEN regexp_full_match(timestamp_gps, moment || '[+-]\d\d:\d\d')
            THEN timezone('UTC', try_cast(timestamp_gps AS TIMESTAMPTZ)) END AS timestamp_gps,
        try_cast(regexp_extract(velocidade, fractional, 1) AS DOUBLE) AS velocidade,
        nullif(sentido, '') AS sentido,
        nullif(vista, '') AS vista,
        nullif(placa, '') AS placa,
        try_cast(regexp_extract(direcao, fractional, 1) AS DOUBLE) AS direcao,
        try_cast(regexp_extract(ignicao, whole, 1) AS BIGINT) AS ignicao,
        try_cast(regexp_extract(hodometro, fractional, 1) AS DOUBLE) AS hodometro,
        try_cast(regexp_extract(capacidade_pe, whole, 1) AS BIGINT) AS capacidade_pe,
        try_cast(regexp_extract(capacidade_sentado, whole, 1) AS BIGINT) AS capacidade_sentado,
        try_cast(regexp_extract(id_migracao_trajeto, whole, 1) AS BIGINT) AS id_migracao_trajeto),
    CASE WHEN regexp_full_match(timestamp_captura, moment || '(\.\d{1,6})?')
        THEN try_cast(timestamp_captura AS TIMESTAMP) END AS etl_update_date
FROM forms

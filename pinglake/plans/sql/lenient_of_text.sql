-- Lenient typing of a relation `text`: strict typing after the tolerated fractions were cut.
WITH raw AS (
    SELECT
        * REPLACE (
            regexp_replace(timestamp_gps, '\.\d{1,6}([+-])', '\1') AS timestamp_gps,
            regexp_replace(linha, '(\d)\.0+\s*$', '\1') AS linha,
            regexp_replace(ignicao, '(\d)\.0+\s*$', '\1') AS ignicao,
            regexp_replace(capacidade_pe, '(\d)\.0+\s*$', '\1') AS capacidade_pe,
            regexp_replace(capacidade_sentado, '(\d)\.0+\s*$', '\1') AS capacidade_sentado,
            regexp_replace(id_migracao_trajeto, '(\d)\.0+\s*$', '\1') AS id_migracao_trajeto),
        rpad(regexp_extract(timestamp_gps, '\.(\d{1,6})[+-]', 1), 6, '0')::BIGINT AS micros
    FROM text
)
SELECT * EXCLUDE (micros) REPLACE (timestamp_gps + to_microseconds(micros) AS timestamp_gps)
FROM ${typed_of_raw}

WITH vehicles AS (
    SELECT *, unnest(entries) AS v, (generate_subscripts(entries, 1) - 1)::INT AS pos
    FROM ${parsed_polls}
)
SELECT
    poll_id, pos, collector_id,
    nullif(v ->> 'codigo', '') AS id_veiculo,
    nullif(v ->> 'linha', '') AS linha,
    nullif(v ->> 'latitude', '') AS latitude,
    nullif(v ->> 'longitude', '') AS longitude,
    epoch_ms(try_cast(regexp_extract(v ->> 'dataHora', '^\d{1,13}$') AS BIGINT)) AS timestamp_gps,
    nullif(v ->> 'velocidade', '') AS velocidade,
    nullif(v ->> 'sentido', '') AS sentido,
    nullif(v ->> 'trajeto', '') AS vista,
    nullif(v ->> 'placa', '') AS placa,
    nullif(v ->> 'direcao', '') AS direcao,
    nullif(v ->> 'ignicao', '') AS ignicao,
    nullif(v ->> 'hodometro', '') AS hodometro,
    nullif(v ->> 'capacidadePeVeiculo', '') AS capacidade_pe,
    nullif(v ->> 'capacidadeSentadoVeiculo', '') AS capacidade_sentado,
    nullif(v ->> 'id_migracao_trajeto', '') AS id_migracao_trajeto,
    timestamp_captura
FROM vehicles
QUALIFY row_number() OVER (PARTITION BY poll_id, id_veiculo, timestamp_gps ORDER BY pos) = 1

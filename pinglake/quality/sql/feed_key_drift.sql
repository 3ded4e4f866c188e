WITH listed AS (
    SELECT timestamp_captura::DATE AS capture_date, json_keys(unnest(entries)) AS keys
    FROM ${parsed_polls}
), days AS (
    SELECT capture_date, count(*) AS total, [
        'codigo', 'linha', 'latitude', 'longitude', 'dataHora', 'velocidade', 'sentido', 'trajeto',
        'placa', 'direcao', 'ignicao', 'hodometro', 'capacidadePeVeiculo',
        'capacidadeSentadoVeiculo', 'id_migracao_trajeto'] AS known
    FROM listed
    GROUP BY capture_date
), uses AS (
    SELECT capture_date, unnest(list_distinct(keys)) AS feed_key, 1 AS used FROM listed
    UNION ALL
    SELECT capture_date, unnest(known), 0 FROM days
)
SELECT
    capture_date, feed_key, list_contains(known, feed_key) AS is_known,
    sum(used)::BIGINT AS vehicles, sum(used) / total AS share
FROM uses JOIN days USING (capture_date)
GROUP BY capture_date, feed_key, known, total

WITH track AS (
    SELECT *, {'plate': plate, 'standing': capacidade_pe, 'seats': capacidade_sentado} AS attributes
    FROM ${normalised_pings}
    WHERE plate IS NOT NULL AND capacidade_pe > 0 AND capacidade_sentado > 0
), numbered AS (
    SELECT *, sum(if(earlier.attributes = attributes, 0, 1))
        OVER (PARTITION BY id_veiculo ORDER BY timestamp_gps)::BIGINT AS version_no
    FROM ${steps_of_track}
)
SELECT
    id_veiculo, version_no, plate AS placa, capacidade_pe, capacidade_sentado,
    min(timestamp_gps) AS valid_from,
    lead(min(timestamp_gps)) OVER (PARTITION BY id_veiculo ORDER BY version_no) AS valid_to,
    count(*) AS pings
FROM numbered
GROUP BY 1, 2, 3, 4, 5

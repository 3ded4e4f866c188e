WITH base AS ${base_build}, metrics AS ${service_metrics}, nulls AS (
    SELECT 'staging' AS layer, count(*) - count(COLUMNS(
        ['id_veiculo', 'latitude', 'longitude', 'timestamp_gps', 'etl_update_date']))
    FROM ${finite_pings}
    UNION ALL BY NAME
    SELECT 'trusted_base' AS layer, count(*) - count(COLUMNS(
        ['id_veiculo', 'latitude', 'longitude', 'timestamp_gps', 'etl_update_date']))
    FROM base
    UNION ALL BY NAME
    SELECT 'trusted_processed' AS layer, count(*) - count(COLUMNS(['data', 'etl_update_date']))
    FROM metrics
), strangers AS (
    SELECT
        count(*) FILTER (coordenadas_validas NOT IN (true, false)) AS coordenadas_validas,
        count(*) FILTER (categoria_velocidade NOT IN (
            'parado', 'lento', 'moderado', 'rapido', 'desconhecido')) AS categoria_velocidade,
        count(*) FILTER (periodo_dia NOT IN ('pico_manha', 'pico_tarde', 'fora_pico'))
            AS periodo_dia
    FROM base
), results AS (
    SELECT layer, 'not_null' AS check_name, column_name, failures
    FROM nulls UNPIVOT (failures FOR column_name IN (COLUMNS(* EXCLUDE (layer))))
    UNION ALL
    SELECT 'trusted_base', 'accepted_values', column_name, failures
    FROM strangers UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'trusted_base', 'unique_combination', 'id_veiculo,timestamp_gps', count(*)
    FROM (SELECT 1 FROM base GROUP BY id_veiculo, timestamp_gps HAVING count(*) > 1)
    UNION ALL
    SELECT 'trusted_processed', 'unique_combination', 'data,linha,periodo_dia', count(*)
    FROM (SELECT 1 FROM metrics GROUP BY data, linha, periodo_dia HAVING count(*) > 1)
)
SELECT *, failures = 0 AS passed FROM results

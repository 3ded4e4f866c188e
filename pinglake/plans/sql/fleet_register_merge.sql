WITH reports AS (
    SELECT * FROM ${normalised_pings}
    WHERE etl_update_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_veiculo ORDER BY etl_update_date DESC, timestamp_gps DESC) = 1
), updated AS (
    SELECT
        id_veiculo,
        coalesce(r.plate, f.placa) AS placa,
        coalesce(r.capacidade_pe, f.capacidade_pe) AS capacidade_pe,
        coalesce(r.capacidade_sentado, f.capacidade_sentado) AS capacidade_sentado,
        r.etl_update_date AS updated_at
    FROM fleet_register AS f JOIN reports AS r USING (id_veiculo)
    WHERE f.updated_at IS NULL OR f.updated_at < r.etl_update_date
)
SELECT *, 'updated' AS action FROM updated
UNION ALL
SELECT *, 'kept' FROM fleet_register ANTI JOIN updated USING (id_veiculo)
UNION ALL
SELECT id_veiculo, plate, capacidade_pe, capacidade_sentado, etl_update_date, 'inserted'
FROM reports ANTI JOIN fleet_register USING (id_veiculo)

WITH RECURSIVE pairs AS (SELECT DISTINCT id_veiculo, plate FROM ${normalised_pings}), reach AS (
    SELECT id_veiculo, id_veiculo AS other FROM pairs
    UNION
    SELECT reach.id_veiculo, b.id_veiculo
    FROM reach JOIN pairs AS a ON a.id_veiculo = other JOIN pairs AS b ON b.plate = a.plate
), labels AS (
    SELECT id_veiculo, min(other) AS group_id FROM reach GROUP BY ALL
), sizes AS (
    SELECT
        group_id, count(DISTINCT id_veiculo) AS group_codes, count(DISTINCT plate) AS group_plates
    FROM labels JOIN pairs USING (id_veiculo)
    GROUP BY ALL
)
SELECT * FROM labels JOIN sizes USING (group_id)

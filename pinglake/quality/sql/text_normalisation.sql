SELECT
    id_veiculo, timestamp_gps, direction AS sentido, plate AS placa,
    direction IS DISTINCT FROM p.sentido OR plate IS DISTINCT FROM p.placa AS changed
FROM ${normalised_pings} AS p

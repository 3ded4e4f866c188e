-- Staged pings with NaN and infinite numbers as null.
SELECT * REPLACE (
    if(isfinite(latitude), latitude, NULL) AS latitude,
    if(isfinite(longitude), longitude, NULL) AS longitude,
    if(isfinite(velocidade), velocidade, NULL) AS velocidade,
    if(isfinite(direcao), direcao, NULL) AS direcao,
    if(isfinite(hodometro), hodometro, NULL) AS hodometro)
FROM staged_pings

-- The metrics over a relation `base`, separately per `run`. Means are taken in whole millionths.
WITH sums AS (
    SELECT
        run, data_gps AS data, linha, periodo_dia,
        count(DISTINCT id_veiculo) AS vehicles,
        count(*) AS pings,
        histogram(categoria_velocidade) AS by_category,
        sum(round(velocidade * 1e6)::HUGEINT) AS speeds, count(velocidade) AS n_speeds,
        min(velocidade) AS slowest, max(velocidade) AS fastest,
        sum(delay_segundos::HUGEINT * 1000000) AS delays, count(delay_segundos) AS n_delays,
        max(delay_segundos) AS longest_delay,
        sum(capacidade_total) AS places, count(capacidade_total) AS n_places,
        sum(round(hodometro * 1e6)::HUGEINT) AS readings, count(hodometro) AS n_readings,
        max(etl_update_date) AS last_capture
    FROM base
    WHERE coordenadas_validas
    GROUP BY ALL
), rounded AS (
    SELECT
        *,
        [sign(m[1]) * ((abs(m[1]) + m[2] * 5000) // (m[2] * 10000)) / 100
            FOR m IN [[speeds, n_speeds], [delays, n_delays], [readings, n_readings]]] AS means,
        [coalesce(by_category[c], 0)::BIGINT
            FOR c IN ['parado', 'lento', 'moderado', 'rapido']] AS counts,
        [((c * 20000 + pings) // (2 * pings)) / 100 FOR c IN counts] AS shares
    FROM sums
)
SELECT
    data, linha, periodo_dia, vehicles AS qtd_veiculos, pings AS total_registros,
    means[1] AS velocidade_media, slowest AS velocidade_minima, fastest AS velocidade_maxima,
    counts[1] AS veiculos_parados, counts[2] AS veiculos_lentos,
    counts[3] AS veiculos_moderados, counts[4] AS veiculos_rapidos,
    means[2] AS delay_medio_segundos, longest_delay AS delay_maximo_segundos,
    places / n_places AS capacidade_media_frota, places::BIGINT AS capacidade_total_frota,
    means[3] AS hodometro_medio,
    shares[1] AS pct_parados, shares[2] AS pct_lentos,
    shares[3] AS pct_moderados, shares[4] AS pct_rapidos,
    last_capture AS etl_update_date, run
FROM rounded

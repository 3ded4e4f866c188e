SELECT
    row_number() OVER (ORDER BY data DESC, qtd_veiculos DESC, linha NULLS LAST, periodo_dia)::INT
        AS place,
    *
FROM ${service_metrics}
QUALIFY place <= 10

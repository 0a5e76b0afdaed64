-- Supply per district and operator.
WITH operators AS (
    SELECT cod_dis, @basic(operador) AS operador, count(*) AS num_puntos_recarga,
           sum(numero_equipos)::BIGINT AS total_equipos_recarga,
           sum(potencia_total_kw) AS potencia_total_kw, max(potencia_max_kw) AS potencia_max_kw
    FROM dim_chargers GROUP BY 1, 2
)
SELECT *, potencia_total_kw / nullif(sum(potencia_total_kw) OVER (PARTITION BY cod_dis), 0)
              AS pct_potencia
FROM operators

-- Belt traffic of 2025 shared out to zones.
WITH weights AS (
    SELECT * REPLACE (@bigint(cod_bar) AS cod_bar, @bigint(cod_dis) AS cod_dis,
                      @plain(peso_area) AS peso_area)
    FROM belt_weights
)
SELECT cod_bar, min(cod_dis) AS cod_dis, min(nombre_barrio) AS nombre_barrio,
       min(nombre_distrito) AS nombre_distrito, id_tiempo,
       coalesce(sum(peso_area * trafico), 0) AS trafico_medio_laborable,
       count(DISTINCT cinturon) AS n_cinturones, ano, mes, DATE '2026-04-15' AS fecha_carga
FROM weights JOIN belt_traffic_months USING (cinturon)
WHERE ano = 2025 AND cod_bar IS NOT NULL AND cod_dis IS NOT NULL
  AND nombre_barrio || nombre_distrito IS NOT NULL
GROUP BY cod_bar, id_tiempo, ano, mes

-- Monthly NO2 per zone.
SELECT cod_bar, min(cod_dis) AS cod_dis, min(nombre_barrio) AS nombre_barrio,
       min(nombre_distrito) AS nombre_distrito, id_tiempo,
       avg(no2_media_mes) AS no2_media_mes_barrio, sum(dias_validos)::BIGINT AS dias_validos_total,
       count(DISTINCT id_estacion_site) AS n_estaciones,
       sum(no2_media_mes * dias_validos) / dias_validos_total AS no2_media_mes_barrio_weighted,
       id_tiempo // 100 AS ano, id_tiempo % 100 AS mes, DATE '2026-04-15' AS fecha_carga
FROM station_month_no2 JOIN active_stations USING (id_estacion_site)
WHERE cod_bar IS NOT NULL AND cod_dis IS NOT NULL AND nombre_barrio || nombre_distrito IS NOT NULL
GROUP BY cod_bar, id_tiempo

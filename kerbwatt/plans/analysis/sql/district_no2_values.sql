-- All daily NO2 values per district and year in ascending order, to check estimated quantiles.
SELECT cod_dis, ano, list(valor ORDER BY valor) AS sorted_values
FROM daily_readings JOIN active_stations USING (id_estacion_site)
WHERE magnitud = 8 AND ano IS NOT NULL AND cod_dis IS NOT NULL GROUP BY ALL

-- The four NO2 measures per zone and month.
SELECT cod_bar, id_tiempo, COLUMNS('^no2_'), dias_validos_total, n_estaciones
FROM silver_air_quality

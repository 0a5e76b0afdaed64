-- Monthly NO2 under the star's key names.
SELECT row_number() OVER (ORDER BY @bucket(cod_bar), cod_bar, id_tiempo) AS id_fact_aire,
       cod_bar AS fk_cod_bar, cod_dis AS fk_cod_dis, id_tiempo AS fk_id_tiempo, ano AS anio, mes,
       COLUMNS('^no2_'), dias_validos_total, n_estaciones
FROM silver_air_quality

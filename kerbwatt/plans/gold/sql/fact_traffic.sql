-- Monthly traffic under the star's key names.
SELECT row_number() OVER (ORDER BY @bucket(cod_bar), cod_bar, id_tiempo) AS id_fact_trafico,
       cod_bar AS fk_cod_bar, cod_dis AS fk_cod_dis, id_tiempo AS fk_id_tiempo, ano AS anio, mes,
       trafico_medio_laborable, n_cinturones
FROM silver_traffic

-- Every indicator per mapped zone and month of 2025.
WITH spine AS (
    SELECT cod_bar, cod_dis, nombre_barrio, nombre_distrito,
           unnest(range(202501, 202513))::INTEGER AS id_tiempo
    FROM dim_geography
), people AS (
    SELECT cod_barrio AS cod_bar, avg(media) AS renta_media_hogar,
           avg(COLUMNS('^indice_de_(.*)')) AS "indice_\1"
    FROM silver_demography GROUP BY ALL
), vehicles AS (
    SELECT cod_barrio AS cod_bar, sum(COLUMNS('vehiculos'))::BIGINT, avg(COLUMNS('^pct_'))
    FROM dim_fleet GROUP BY ALL
), supply AS (
    SELECT cod_bar, count(*) AS num_puntos_recarga,
           sum(numero_equipos)::BIGINT AS total_equipos_recarga,
           sum(COLUMNS('potencia_total_kw')), max(COLUMNS('potencia_max_kw'))
    FROM dim_chargers GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY @bucket(cod_bar), cod_bar, id_tiempo) AS id_fact,
       cod_bar AS fk_cod_bar, spine.cod_dis AS fk_cod_dis, id_tiempo AS fk_id_tiempo,
       spine.nombre_barrio, spine.nombre_distrito, 2025 AS anio, id_tiempo % 100 AS mes,
       no2_media_mes_barrio, no2_media_mes_barrio_weighted,
       dias_validos_total AS dias_validos_no2, n_estaciones AS n_estaciones_no2,
       trafico_medio_laborable, n_cinturones, viv_total, viv_principal, viv_alquiler, viv_propiedad,
       pct_alquiler_principal, pct_propiedad_principal,
       renta_media_hogar, indice_envejecimiento, indice_juventud, indice_dependencia,
       total_vehiculos, vehiculos_eco, vehiculos_cero, vehiculos_electricos,
       pct_eco, pct_cero, pct_electricos, supply.* EXCLUDE (cod_bar),
       NULL::DOUBLE AS scoring_final_prioridad
FROM spine
LEFT JOIN silver_air_quality USING (cod_bar, id_tiempo)
LEFT JOIN silver_traffic USING (cod_bar, id_tiempo)
LEFT JOIN silver_housing USING (cod_bar)
LEFT JOIN people USING (cod_bar)
LEFT JOIN vehicles USING (cod_bar)
LEFT JOIN supply USING (cod_bar)

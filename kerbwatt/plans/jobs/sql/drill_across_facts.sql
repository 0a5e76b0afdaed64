-- What the facts jointly hold about zone 14, and about January 2025.
WITH zone_months AS (
    SELECT fk_cod_bar, fk_id_tiempo, max(COLUMNS('^scoring_|^no2_media_mes_barrio$|^trafico_'))
    FROM (
        SELECT * FROM fact_scores
        UNION ALL BY NAME SELECT * FROM fact_air_quality
        UNION ALL BY NAME SELECT * FROM fact_traffic
    ) GROUP BY fk_cod_bar, fk_id_tiempo
), wanted AS (
    SELECT 'zone' AS lookup_name, * FROM zone_months WHERE fk_cod_bar = 14
    UNION ALL SELECT 'month', * FROM zone_months WHERE fk_id_tiempo = 202501
)
SELECT lookup_name, fk_cod_bar, fk_id_tiempo,
       (SELECT nombre_barrio FROM dim_geography WHERE cod_bar = wanted.fk_cod_bar) AS nombre_barrio,
       scoring_final_prioridad, scoring_con_no2, no2_media_mes_barrio, trafico_medio_laborable,
       (SELECT avg(renta_media_hogar) FROM fact_demography
        WHERE fk_cod_bar = wanted.fk_cod_bar) AS renta_media_hogar,
       (SELECT nullif(count(*), 0) FROM fact_chargers
        WHERE fk_cod_bar = wanted.fk_cod_bar) AS num_puntos_recarga,
       (SELECT sum(potencia_total_kw) FROM fact_chargers
        WHERE fk_cod_bar = wanted.fk_cod_bar) AS potencia_total_kw,
       (SELECT sum(vehiculos_eco_cero)::BIGINT FROM fact_fleet_history
        WHERE fk_cod_bar = wanted.fk_cod_bar AND anio = fk_id_tiempo // 100) AS vehiculos_eco_cero
FROM wanted

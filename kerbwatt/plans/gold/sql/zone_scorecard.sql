-- Yearly means per zone. Only the score, traffic and NO2 vary by month.
WITH yearly AS (
    SELECT fk_cod_bar, avg(priority_score.scoring_final_prioridad) AS scoring_final,
           avg(trafico_medio_laborable) AS trafico_medio, avg(no2_media_mes_barrio) AS no2_medio
    FROM fact_zone_month JOIN priority_score USING (fk_cod_bar, fk_id_tiempo) GROUP BY ALL
)
SELECT fk_cod_bar, nombre_barrio, nombre_distrito, fk_cod_dis, scoring_final,
       (vehiculos_eco + vehiculos_cero)::DOUBLE AS demanda_ev, pct_alquiler_principal AS pct_alquiler,
       renta_media_hogar AS renta_media, trafico_medio, indice_juventud,
       coalesce(num_puntos_recarga, 0)::DOUBLE AS num_puntos_recarga, no2_medio,
       vehiculos_electricos::DOUBLE AS vehiculos_electricos, total_vehiculos::DOUBLE AS total_vehiculos
FROM fact_zone_month JOIN yearly USING (fk_cod_bar)
WHERE mes = 1

-- Both scores under the ids of the wide fact.
SELECT id_fact, fk_cod_bar, fk_cod_dis, fk_id_tiempo, anio, mes,
       priority_score.scoring_final_prioridad, scoring_con_no2
FROM fact_zone_month
JOIN priority_score USING (fk_cod_bar, fk_id_tiempo)
JOIN priority_score_no2 USING (fk_cod_bar, fk_id_tiempo)

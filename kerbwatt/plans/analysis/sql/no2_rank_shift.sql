-- Yearly score and rank without and with NO2.
WITH yearly AS (
    SELECT fact_scores.fk_cod_bar, avg(fact_scores.scoring_final_prioridad) AS scoring,
           avg(scoring_con_no2) AS scoring_no2, count(no2_media_mes_barrio) AS meses_con_no2
    FROM fact_scores JOIN fact_zone_month USING (id_fact) GROUP BY ALL
)
SELECT *,
       if(scoring IS NULL, NULL, rank() OVER (ORDER BY @exact(scoring) DESC NULLS LAST)) AS puesto,
       if(scoring_no2 IS NULL, NULL, rank() OVER (ORDER BY @exact(scoring_no2) DESC NULLS LAST))
           AS puesto_no2,
       puesto - puesto_no2 AS cambio
FROM yearly

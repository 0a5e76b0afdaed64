-- The ten best scores of January.
SELECT row_number() OVER best::INTEGER AS puesto, fk_cod_bar, nombre_barrio, nombre_distrito,
       round(@exact(scoring_final_prioridad), 2)::DOUBLE AS scoring,
       round(@exact(scoring_con_no2), 2)::DOUBLE AS scoring_no2
FROM fact_scores JOIN dim_geography ON cod_bar = fk_cod_bar
WHERE mes = 1
WINDOW best AS (ORDER BY @exact(scoring_final_prioridad) DESC NULLS FIRST, fk_cod_bar)
QUALIFY puesto <= 10

-- The mean of the six scaled criteria, from 0 to 100.
SELECT fk_cod_bar, fk_id_tiempo, 100 * avg(merit) AS scoring_final_prioridad
FROM scaled_criteria WHERE criterion != 'no2' GROUP BY ALL

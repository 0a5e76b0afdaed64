-- The mean of all seven scaled criteria, from 0 to 100.
SELECT fk_cod_bar, fk_id_tiempo, 100 * avg(merit) AS scoring_con_no2
FROM scaled_criteria GROUP BY ALL

-- The yearly mean of each criterion's part in the monthly scores.
WITH parts AS (
    SELECT *, 100 * coalesce(merit, 0)
                  / nullif(count(merit) OVER (PARTITION BY fk_cod_bar, fk_id_tiempo), 0) AS points
    FROM scaled_criteria WHERE criterion != 'no2'
)
SELECT fk_cod_bar, criterion AS criterio, avg(points) AS aportacion, count(merit) AS meses_con_dato
FROM parts GROUP BY ALL

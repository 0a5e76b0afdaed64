-- Yearly score and rank with equal weights and with each criterion doubled.
WITH monthly AS (
    SELECT fk_cod_bar, fk_id_tiempo, scenario,
           100 * weighted_avg(merit, if(criterion = scenario, 2, 1)) AS scoring
    FROM scaled_criteria,
         unnest(['base', 'demanda', 'alquiler', 'renta', 'trafico', 'juventud', 'recarga'])
             AS scenarios(scenario)
    WHERE criterion != 'no2' GROUP BY fk_cod_bar, fk_id_tiempo, scenario
), ranked AS (
    SELECT *, if(scoring IS NULL, NULL, rank() OVER best) AS puesto
    FROM (SELECT fk_cod_bar, scenario, avg(scoring) AS scoring FROM monthly GROUP BY ALL)
    WINDOW best AS (PARTITION BY scenario ORDER BY @exact(scoring) DESC NULLS LAST)
)
SELECT ranked.*, base.puesto - ranked.puesto AS cambio
FROM ranked JOIN ranked AS base ON base.fk_cod_bar = ranked.fk_cod_bar AND base.scenario = 'base'

-- The three best zones of each district.
SELECT fk_cod_dis, row_number() OVER best::INTEGER AS puesto, fk_cod_bar,
       zone_scorecard.nombre_barrio, scoring_final, puntos, inversion_total, break_even_anios
FROM zone_scorecard LEFT JOIN charger_payback USING (fk_cod_bar)
WHERE scoring_final IS NOT NULL
WINDOW best AS (PARTITION BY fk_cod_dis ORDER BY @exact(scoring_final) DESC, fk_cod_bar)
QUALIFY puesto <= 3

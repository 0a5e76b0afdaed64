-- Totals per district and for the city.
SELECT if(grouping(fk_cod_dis) = 0, 'distrito', 'ciudad') AS nivel, fk_cod_dis, count(*) AS n_barrios,
       avg(scoring_final) AS scoring_medio, sum(demanda_ev) AS demanda_ev,
       sum(num_puntos_recarga) AS num_puntos_recarga, sum(puntos)::BIGINT AS puntos,
       sum(inversion_total) AS inversion_total, sum(margen_anual) AS margen_anual,
       sum(inversion_total) / nullif(sum(margen_anual), 0) AS break_even_anios
FROM zone_scorecard LEFT JOIN charger_payback USING (fk_cod_bar)
GROUP BY ROLLUP (fk_cod_dis) HAVING n_barrios > 0

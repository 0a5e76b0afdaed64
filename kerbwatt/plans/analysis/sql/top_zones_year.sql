-- The ten best yearly scores.
SELECT row_number() OVER (ORDER BY @exact(scoring_final) DESC NULLS FIRST, fk_cod_bar)::INTEGER AS puesto,
       fk_cod_bar, nombre_barrio, nombre_distrito, round(@exact(scoring_final), 2)::DOUBLE AS scoring
FROM zone_scorecard QUALIFY puesto <= 10

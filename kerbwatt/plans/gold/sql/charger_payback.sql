-- The default scenario of the payback model, with its rounded inputs.
SELECT fk_cod_bar, nombre_barrio, nombre_distrito,
       round(@exact(scoring_final), 3)::DOUBLE AS scoring,
       round(round(@exact(vehiculos_eco_cero_prediccion), 6))::DOUBLE AS ve_2028,
       round(@exact(50 * pct_alquiler), 1)::DOUBLE AS pct_publica, puntos,
       round(@exact(2 + scoring_final / 25), 1)::DOUBLE AS recargas_dia,
       inversion_total, margen_anual, break_even_anios
FROM payback_scenarios JOIN zone_scorecard USING (fk_cod_bar) JOIN fleet_forecast USING (fk_cod_bar)
WHERE anio = 2028 AND precio_kwh = 0.45 AND coste_kwh = 0.15 AND factor_cobertura = 0.5

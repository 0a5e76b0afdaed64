-- Chargers, investment, margin and payback per zone under eighteen sets of assumptions.
WITH sized AS (
    SELECT fk_cod_bar, precio_kwh, coste_kwh, factor_cobertura,
           vehiculos_eco_cero_prediccion * pct_alquiler * factor_cobertura * 1.3 / 11 AS need,
           greatest(ceil(@exact(need)), 1)::BIGINT AS puntos,
           puntos * ((2 + scoring_final / 25) * 14.8 * 365 * (precio_kwh - coste_kwh) - 800) AS margin
    FROM zone_scorecard JOIN fleet_forecast USING (fk_cod_bar),
         unnest([0.35, 0.45, 0.55]::DOUBLE[]) AS prices(precio_kwh),
         unnest([0.15, 0.30]::DOUBLE[]) AS costs(coste_kwh),
         unnest([0.25, 0.5, 0.75]::DOUBLE[]) AS coverages(factor_cobertura)
    WHERE anio = 2028
)
SELECT * EXCLUDE (need, margin), (puntos * 10000)::DOUBLE AS inversion_total,
       round(@exact(margin))::DOUBLE AS margen_anual,
       round(@exact(inversion_total / nullif(margin, 0)), 2)::DOUBLE AS break_even_anios
FROM sized

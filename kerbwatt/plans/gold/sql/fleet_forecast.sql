-- Each zone's least-squares line through 2022 to 2025, read off for 2026 to 2028.
WITH fitted AS (
    SELECT fk_cod_bar, avg(anio) AS mean_year, avg(vehiculos_eco_cero) AS mean_fleet,
           if(count(*) > 1, regr_slope(vehiculos_eco_cero, anio - 2022), 0) AS slope,
           unnest([2026, 2027, 2028]) AS target
    FROM yearly_fleet WHERE anio BETWEEN 2022 AND 2025 GROUP BY fk_cod_bar
)
SELECT fk_cod_bar, target AS anio,
       greatest(mean_fleet + slope * (target - mean_year), 0) AS vehiculos_eco_cero_prediccion
FROM fitted

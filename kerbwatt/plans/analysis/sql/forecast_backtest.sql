-- 2025 as predicted from the earlier years, against their last value.
WITH fitted AS (
    SELECT fk_cod_bar, count(*)::INTEGER AS n_anios,
           if(count(*) > 1, regr_slope(vehiculos_eco_cero, anio - 2022), 0) AS slope,
           greatest(avg(vehiculos_eco_cero) + slope * (2025 - avg(anio)), 0) AS prediccion,
           arg_max(vehiculos_eco_cero, anio) AS prediccion_ingenua
    FROM yearly_fleet WHERE anio BETWEEN 2022 AND 2024 GROUP BY fk_cod_bar
)
SELECT fk_cod_bar, n_anios, vehiculos_eco_cero AS observado, prediccion, prediccion_ingenua,
       abs(prediccion - observado) + 0.001 < abs(prediccion_ingenua - observado) AS mejora
FROM fitted JOIN yearly_fleet USING (fk_cod_bar) WHERE anio = 2025

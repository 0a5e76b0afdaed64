-- Needed against installed public charging power per zone and forecast year.
WITH installed AS (SELECT cod_bar, sum(potencia_total_kw) AS kw FROM dim_chargers GROUP BY ALL)
SELECT fk_cod_bar, anio,
       vehiculos_eco_cero_prediccion * pct_alquiler_principal * 0.5 * 1.3 AS kw_necesarios,
       coalesce(kw, 0) AS kw_instalados,
       if(kw_necesarios < kw_instalados, 0, kw_necesarios - kw_instalados) AS kw_deficit,
       if(kw_necesarios >= 0.000001, kw_instalados / kw_necesarios, NULL) AS cobertura
FROM fleet_forecast
LEFT JOIN silver_housing ON silver_housing.cod_bar = fk_cod_bar
LEFT JOIN installed ON installed.cod_bar = fk_cod_bar

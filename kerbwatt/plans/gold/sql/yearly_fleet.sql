-- All and low-emission vehicles per mapped zone and year.
SELECT fk_cod_bar, anio, sum(total_vehiculos)::BIGINT AS total_vehiculos,
       sum(vehiculos_eco_cero)::BIGINT AS vehiculos_eco_cero
FROM fact_fleet_history GROUP BY ALL

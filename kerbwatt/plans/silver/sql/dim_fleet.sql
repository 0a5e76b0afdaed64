-- The 2025 register file per zone and tax year.
SELECT cod_barrio, cod_distrito, barrio, distrito, ejercicio,
       sum(n)::BIGINT AS total_vehiculos,
       sum(if(flag_turismo, n, 0))::BIGINT AS total_turismos,
       sum(if(flag_cero, n, 0))::BIGINT AS vehiculos_cero,
       sum(if(flag_eco, n, 0))::BIGINT AS vehiculos_eco,
       sum(if(flag_eco_cero, n, 0))::BIGINT AS vehiculos_eco_cero,
       sum(if(flag_electrico, n, 0))::BIGINT AS vehiculos_electricos,
       sum(if(flag_hibrido, n, 0))::BIGINT AS vehiculos_hibridos,
       sum(if(flag_phev, n, 0))::BIGINT AS vehiculos_phev,
       vehiculos_cero / nullif(total_vehiculos, 0) AS pct_cero,
       vehiculos_eco / nullif(total_vehiculos, 0) AS pct_eco,
       vehiculos_eco_cero / nullif(total_vehiculos, 0) AS pct_eco_cero,
       vehiculos_electricos / nullif(total_vehiculos, 0) AS pct_electricos,
       sum(edad_vehiculo * n) / nullif(sum(if(edad_vehiculo IS NULL, 0, n)), 0) AS antiguedad_media,
       'barrio' AS nivel_geografico, 'Padrón de vehículos - Ayuntamiento de Madrid' AS fuente
FROM (SELECT *, coalesce(contador, 0) AS n FROM clean_register)
WHERE file_year = 2025 AND ejercicio IS NOT NULL
GROUP BY cod_barrio, cod_distrito, barrio, distrito, ejercicio

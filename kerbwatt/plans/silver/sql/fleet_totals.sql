-- All register files per zone and tax year.
SELECT cod_barrio, cod_distrito, barrio, distrito, ejercicio,
       sum(n)::BIGINT AS total_vehiculos,
       sum(if(flag_eco, n, 0))::BIGINT AS vehiculos_eco,
       sum(if(flag_cero, n, 0))::BIGINT AS vehiculos_cero,
       sum(if(flag_eco_cero, n, 0))::BIGINT AS vehiculos_eco_cero,
       sum(if(flag_electrico, n, 0))::BIGINT AS vehiculos_electricos,
       vehiculos_eco / nullif(total_vehiculos, 0) AS pct_eco,
       vehiculos_cero / nullif(total_vehiculos, 0) AS pct_cero,
       vehiculos_electricos / nullif(total_vehiculos, 0) AS pct_electricos
FROM (SELECT *, coalesce(contador, 0) AS n FROM clean_register)
WHERE ejercicio IS NOT NULL
GROUP BY cod_barrio, cod_distrito, barrio, distrito, ejercicio

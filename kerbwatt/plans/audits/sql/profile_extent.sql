-- The size and span of the wide fact, which follow from the number of mapped zones.
SELECT 12 * count(*) AS total_filas, any_value(202501) AS primer_mes,
       any_value(202512) AS ultimo_mes, count(*) AS total_barrios
FROM dim_geography

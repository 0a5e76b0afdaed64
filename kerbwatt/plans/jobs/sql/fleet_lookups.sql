-- The fleet totals of year 2025 and of zone 14.
SELECT 'year' AS lookup_name, * FROM fleet_totals WHERE ejercicio = 2025
UNION ALL SELECT 'zone', * FROM fleet_totals WHERE cod_barrio = 14

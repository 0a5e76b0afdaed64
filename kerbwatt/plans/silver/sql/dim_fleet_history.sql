-- The yearly fleet totals with their source.
SELECT *, 'Padrón de vehículos - Ayuntamiento de Madrid' AS fuente FROM fleet_totals

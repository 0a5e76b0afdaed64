-- The active stations that have one site id and do not share it.
SELECT site_ids[1] AS id_estacion_site, * EXCLUDE (site_ids)
FROM station_site_lists WHERE len(site_ids) = 1
QUALIFY count(*) OVER (PARTITION BY site_ids) = 1

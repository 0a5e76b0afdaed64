-- The distinct active stations, each with the site ids that its readings carry.
WITH active AS (
    SELECT DISTINCT @bigint(estacion) AS estacion, nombre_estacion, @comma(lat) AS lat,
           @comma(lon) AS lon, @bigint(cod_dis) AS cod_dis, @bigint(cod_bar) AS cod_bar,
           nombre_barrio, nombre_distrito, coalesce(fecha_extraccion, '2026-04-15') AS fecha_extraccion
    FROM air_stations WHERE lower(@trimmed(situacion)) = 'alta'
), seen AS (
    SELECT estacion, list(DISTINCT id_estacion_site) AS site_ids
    FROM typed_readings WHERE id_estacion_site IS NOT NULL GROUP BY estacion
)
SELECT * FROM active LEFT JOIN seen USING (estacion)

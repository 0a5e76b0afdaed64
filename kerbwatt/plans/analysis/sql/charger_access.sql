-- Per zone, how far its addresses lie from the nearest site, by comparing each with every site.
WITH sites AS (
    SELECT latitud, longitud FROM geocode_charging_sites WHERE id_punto IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY id_punto) AND "precision" IN ('portal', 'calle')
), measured AS (
    SELECT zone, (
        SELECT min(2 * 6371000 * asin(sqrt(
            sin(radians(latitud - north) / 2) ** 2
            + cos(radians(north)) * cos(radians(latitud)) * sin(radians(longitud - east) / 2) ** 2
        ))) FROM sites
    ) AS metres
    FROM located_entrances
)
SELECT zone AS cod_bar, count(*) AS n_direcciones, count(*) FILTER (metres <= 200) AS n_cubiertas,
       n_cubiertas / n_direcciones AS pct_cubiertas,
       avg(metres) AS distancia_media_m, max(metres) AS distancia_max_m
FROM measured GROUP BY zone

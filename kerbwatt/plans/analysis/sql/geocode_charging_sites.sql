-- Each listed site at the mean position of the entrances that best fit its address.
WITH districts AS (
    SELECT @basic(nomdis) AS district_name, min(@bigint(coddis)) AS code
    FROM zone_list GROUP BY 1 HAVING count(DISTINCT @bigint(coddis)) = 1
), sites AS MATERIALIZED (
    SELECT row_id, coalesce(cod_dis, code) AS district, cod_bar AS zone,
           @street(ubicacion) AS street, @house(ubicacion) AS house
    FROM dim_chargers LEFT JOIN districts ON district_name = @basic(distrito)
), related AS (
    SELECT row_id, 1 AS level, north, east
    FROM sites JOIN located_entrances USING (district, street, house)
    UNION ALL SELECT row_id, 2, north, east FROM sites JOIN located_entrances USING (district, street)
    UNION ALL SELECT row_id, 3, north, east FROM sites JOIN located_entrances USING (zone)
    UNION ALL SELECT row_id, 4, north, east FROM sites JOIN located_entrances USING (district)
), placed AS (
    SELECT row_id, level, avg(north) AS latitud, avg(east) AS longitud
    FROM related GROUP BY row_id, level QUALIFY level = min(level) OVER (PARTITION BY row_id)
)
SELECT row_id, id_punto, direccion_completa, placed.latitud, placed.longitud,
       ['portal', 'calle', 'barrio', 'distrito'][level] AS "precision"
FROM dim_chargers LEFT JOIN placed USING (row_id)

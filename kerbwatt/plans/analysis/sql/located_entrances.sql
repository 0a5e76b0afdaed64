-- The entrances of the street directory that have a usable position.
SELECT @bigint(cod_dis) AS district, @bigint(cod_bar) AS zone, @street(ubicacion) AS street,
       @house(ubicacion) AS house, @comma(lat) AS north, @comma(lon) AS east, point_id
FROM address_points
WHERE abs(north) <= 90 AND abs(east) <= 180 AND NOT (north = 0 AND east = 0)

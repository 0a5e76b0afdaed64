-- Each zoned section with its weight and, if its zone name fits exactly one code, that code.
WITH codes AS (
    SELECT @no_punct(nombre) AS zone_name, min(@bigint(cod_bar)) AS cod_barrio
    FROM zone_list GROUP BY zone_name HAVING count(DISTINCT @bigint(cod_bar)) = 1
)
SELECT *, @bigint(distrito_id) AS coddis, coalesce(densidad_habitantes_ha, 0) AS weight
FROM section_indicators LEFT JOIN codes ON zone_name = @no_punct(nombre_barrio)

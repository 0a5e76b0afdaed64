-- The first sheet row of each census section, with its zone if the bridge has one.
WITH filled AS (
    SELECT *, cells[2] AS seccion_id,
           last_value(nullif(regexp_extract(cells[1], '^[0-9]{2,}'), '') IGNORE NULLS)
               OVER (PARTITION BY file_name ORDER BY row_idx) AS distrito_id
    FROM section_indicator_grid
), firsts AS (
    SELECT *, distrito_id || '_' || seccion_id AS nexo
    FROM filled WHERE regexp_full_match(seccion_id, '[0-9]{3}')
    QUALIFY row_number() OVER (PARTITION BY distrito_id, seccion_id ORDER BY file_name, row_idx) = 1
)
SELECT firsts.*, distrito_nombre, nombre_barrio, codigo_barrio IS NOT NULL AS has_zone
FROM firsts LEFT JOIN section_bridge USING (nexo)

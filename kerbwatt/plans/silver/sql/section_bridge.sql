-- The first claim on each section, and the two patches where there is none.
WITH claimed AS (
    SELECT * EXCLUDE (file_name, row_idx), printf('%s_%03d', distrito_id, seccion) AS nexo
    FROM expand_section_ranges WHERE distrito_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY nexo ORDER BY file_name, row_idx) = 1
)
SELECT * FROM claimed
UNION ALL
SELECT *
FROM (VALUES ('10', 'LUBRANA', '10.6', 'Vientoalto', 220, '10_220'),
             ('16', 'HONDARZA', '16.6', 'Fuentelmar', 137, '16_137'))
    AS patches(distrito_id, distrito_nombre, codigo_barrio, nombre_barrio, seccion, nexo)
WHERE nexo NOT IN (SELECT nexo FROM claimed)

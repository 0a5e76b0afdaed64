-- The seven measures of each zoned section.
SELECT distrito_id, distrito_nombre, nombre_barrio, seccion_id, nexo,
       max(number) FILTER (indicator = 'densidad_habitantes_ha') AS densidad_habitantes_ha,
       max(number) FILTER (indicator = 'media') AS media,
       max(number) FILTER (indicator = 'indice_de_juventud') AS indice_de_juventud,
       max(number) FILTER (indicator = 'indice_de_envejecimiento') AS indice_de_envejecimiento,
       max(number) FILTER (indicator = 'indice_de_dependencia') AS indice_de_dependencia,
       max(number) FILTER (indicator = 'proporcion_de_juventud') AS proporcion_de_juventud,
       max(number) FILTER (indicator = 'proporcion_de_envejecimiento') AS proporcion_de_envejecimiento
FROM section_sheet_rows LEFT JOIN section_cells USING (nexo)
WHERE has_zone
GROUP BY ALL

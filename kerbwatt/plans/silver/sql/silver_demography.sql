-- Density-weighted means of the six measures per zone.
SELECT coddis || '_' || cod_barrio AS clave_barrio_dem, coddis, nombre_barrio, cod_barrio,
       coalesce(sum(COLUMNS('^(media|indice_.*|proporcion_.*)\z') * weight) / nullif(sum(weight), 0), 0)
           AS "\1"
FROM coded_sections WHERE cod_barrio IS NOT NULL
GROUP BY coddis, nombre_barrio, cod_barrio

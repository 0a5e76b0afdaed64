-- The keys of each raw air reading.
SELECT line_no, @site_id(punto_muestreo) AS id_estacion_site, @bigint(estacion) AS estacion,
       @int(magnitud) AS magnitud, @int(ano) AS ano, @int(mes) AS mes
FROM air_readings

-- Each air reading with the number and sum of its valid days.
SELECT line_no, provincia, municipio, typed.estacion, typed.magnitud, punto_muestreo,
       typed.ano, typed.mes, count(valor) AS dias_validos, sum(valor) AS suma_valores
FROM (SELECT line_no, nullif(provincia, '') AS provincia, nullif(municipio, '') AS municipio,
             nullif(punto_muestreo, '') AS punto_muestreo FROM air_readings)
JOIN typed_readings AS typed USING (line_no)
LEFT JOIN daily_readings USING (line_no)
GROUP BY ALL

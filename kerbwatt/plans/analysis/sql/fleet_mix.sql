-- Vehicles and mean age per year, with every subtotal of district, type and label.
SELECT ejercicio, grouping(cod_distrito, tipo_vehiculo, etiqueta)::INTEGER AS nivel,
       cod_distrito, tipo_vehiculo, etiqueta, coalesce(sum(contador), 0)::BIGINT AS vehiculos,
       sum(edad_vehiculo * contador) / nullif(sum(contador) FILTER (edad_vehiculo IS NOT NULL), 0)
           AS antiguedad_media
FROM (SELECT *, if(flag_cero, 'CERO', if(flag_eco, 'ECO', 'RESTO')) AS etiqueta FROM clean_register)
WHERE ejercicio IS NOT NULL
GROUP BY ejercicio, CUBE (cod_distrito, tipo_vehiculo, etiqueta)

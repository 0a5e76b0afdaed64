-- Every listed site, with the codes of the one zone that its names fit.
WITH zones AS (
    SELECT @basic(nomdis) AS district, @basic(nombre) AS zone_name,
           @bigint(coddis) AS district_code, @bigint(cod_bar) AS zone_code
    FROM zone_list
    QUALIFY count(*) OVER (PARTITION BY district, zone_name) = 1
), sites AS (
    SELECT *, @basic(distrito) AS district,
           CASE @basic(barrio)
               WHEN 'VESGO' THEN 'ALMAREN'
               WHEN 'TEJARINES' THEN 'LOS TEJARINES'
               WHEN 'VALDORNA, CASCO' THEN 'VALDORNA - CASCO'
               ELSE @basic(barrio) END AS zone_name
    FROM charging_sites
), powers AS (
    SELECT row_id, string_agg(potencia_kw, ',' ORDER BY unit_no) AS listed,
           sum(potencia_kw) AS potencia_total_kw, max(potencia_kw) AS potencia_max_kw
    FROM charger_unit_powers GROUP BY row_id
)
SELECT row_id, id_punto, @trimmed(operador) AS operador, @trimmed(distrito) AS distrito,
       @trimmed(barrio) AS barrio, district_code AS cod_dis, @bigint(sites.cod_bar) AS num_barrio,
       zone_code AS cod_bar, @trimmed(ubicacion) AS ubicacion,
       concat_ws(', ', @trimmed(ubicacion), @trimmed(distrito), 'Madrid', 'Spain') AS direccion_completa,
       @trimmed(emplazamiento) AS emplazamiento, @bigint(no_equipos) AS numero_equipos,
       @trimmed(caracteristicas_equipo) AS caracteristicas_equipo,
       concat('[', listed, ']') AS potencias_equipos_kw, potencia_total_kw, potencia_max_kw,
       NULL::DOUBLE AS latitud, NULL::DOUBLE AS longitud, @trimmed(horario) AS horario,
       'Ayuntamiento de Madrid' AS fuente
FROM sites LEFT JOIN zones USING (district, zone_name) LEFT JOIN powers USING (row_id)

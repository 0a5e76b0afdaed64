-- The charging sites under the star's key names.
SELECT row_number() OVER (ORDER BY @bucket(row_id), row_id) AS id_fact_recarga, row_id,
       cod_bar AS fk_cod_bar, cod_dis AS fk_cod_dis, id_punto, operador, ubicacion,
       direccion_completa, emplazamiento, numero_equipos, COLUMNS('^potencia_|itud')
FROM dim_chargers

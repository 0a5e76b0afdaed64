-- The supply of each zone's current sites.
SELECT cod_bar, count(*) AS num_puntos_recarga, sum(numero_equipos)::BIGINT AS total_equipos_recarga,
       sum(COLUMNS('potencia_total_kw')), max(COLUMNS('potencia_max_kw'))
FROM current_sites GROUP BY cod_bar

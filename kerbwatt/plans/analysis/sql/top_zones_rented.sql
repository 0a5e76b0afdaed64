-- The ten highest shares of rented homes.
SELECT row_number() OVER (ORDER BY pct_alquiler_principal DESC, fk_cod_bar)::INTEGER AS puesto,
       fk_cod_bar, nombre_barrio, nombre_distrito, pct_alquiler_principal, viv_alquiler,
       num_puntos_recarga
FROM fact_zone_month WHERE fk_id_tiempo = 202501 AND pct_alquiler_principal IS NOT NULL
QUALIFY puesto <= 10

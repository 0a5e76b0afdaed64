-- The housing rows that match one zone and whose shares add up.
SELECT cod_bar, cod_dis, nombre_barrio, nombre_distrito, 2021 AS anio_ref,
       viv_total, viv_no_principal, viv_principal, viv_propiedad, viv_alquiler, viv_otro,
       pct_alquiler_principal, pct_propiedad_principal, pct_otro_principal,
       viv_no_principal / nullif(viv_total, 0) AS pct_no_principal_total, pct_suma_principal,
       'Ayuntamiento de Madrid (CSEBD) - Viviendas por régimen de tenencia y superficie útil' AS fuente,
       DATE '2026-04-15' AS fecha_carga, 'barrio' AS nivel_geografico_origen,
       'directo_desde_CSEBD_barrio' AS metodo_asignacion
FROM housing_matches
WHERE times_listed = 1 AND times_reported = 1 AND adds_up AND cod_bar IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY cod_bar) = 1

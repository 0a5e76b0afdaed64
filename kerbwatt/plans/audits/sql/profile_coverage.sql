-- The rows of the wide fact that have each indicator.
SELECT total, vehiculos_eco AS con_eco, vehiculos_cero AS con_cero,
       pct_alquiler_principal AS con_alquiler, renta_media_hogar AS con_renta,
       trafico_medio_laborable AS con_trafico, no2_media_mes_barrio AS con_no2,
       num_puntos_recarga AS con_recarga, indice_juventud AS con_juventud,
       indice_envejecimiento AS con_envejecimiento, vehiculos_electricos AS con_electricos,
       pct_electricos AS con_pct_electricos
FROM (SELECT count(*) AS total, count(COLUMNS(*)) FROM fact_zone_month)

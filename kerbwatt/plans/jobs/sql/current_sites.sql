-- The newest row of each charging site.
SELECT id_punto, row_id, operador, cod_dis, cod_bar, ubicacion, numero_equipos,
       potencia_total_kw, potencia_max_kw, count(*) OVER site AS versions
FROM dim_chargers WHERE id_punto IS NOT NULL
WINDOW site AS (PARTITION BY id_punto)
QUALIFY row_id = max(row_id) OVER site

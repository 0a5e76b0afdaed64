-- Per month, the zones that have each main indicator. A zone has one row a month.
SELECT fk_id_tiempo, anio, mes, fk_cod_bar AS barrios_con_dato,
       no2_media_mes_barrio AS barrios_con_no2, trafico_medio_laborable AS barrios_con_trafico,
       vehiculos_electricos AS barrios_con_vehiculos, renta_media_hogar AS barrios_con_renta
FROM (
    SELECT fk_id_tiempo, anio, mes, count(COLUMNS(* EXCLUDE (fk_id_tiempo, anio, mes)))
    FROM fact_zone_month GROUP BY ALL
)

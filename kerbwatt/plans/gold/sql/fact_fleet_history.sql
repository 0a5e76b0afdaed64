-- The fleet totals of mapped zones.
SELECT row_number() OVER (ORDER BY @bucket(cod_barrio), cod_barrio, ejercicio, cod_distrito,
                                   barrio NULLS FIRST, distrito NULLS FIRST) AS id_fact_veh_hist,
       cod_barrio AS fk_cod_bar, cod_distrito AS fk_cod_dis, ejercicio AS anio,
       COLUMNS('vehiculos|^pct_')
FROM fleet_totals SEMI JOIN dim_geography ON cod_bar = cod_barrio

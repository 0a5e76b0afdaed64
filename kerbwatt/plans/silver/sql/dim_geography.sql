-- The mapped zones with readable, unrepeated codes.
WITH typed AS (
    SELECT * REPLACE (@bigint(cod_bar) AS cod_bar, @bigint(num_bar) AS num_bar),
           @bigint(coddis) AS cod_dis, @comma(area) AS area_m2
    FROM zone_geography
), kept AS (
    SELECT * FROM typed
    WHERE cod_bar IS NOT NULL AND cod_dis IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY cod_bar) = 1
)
SELECT printf('BARRIO_%03d', cod_bar) AS id_geografia, cod_bar, cod_dis, cod_dis_tx AS cod_dis_txt,
       nombre AS nombre_barrio, nomdis AS nombre_distrito, num_bar,
       area_m2, area_m2 / 1000000 AS area_km2, area_m2 / 10000 AS area_ha,
       area_m2 / nullif(sum(area_m2) OVER (), 0) AS pct_area_madrid,
       @ascii_lower(nombre) AS nombre_barrio_norm, @ascii_lower(nomdis) AS nombre_distrito_norm,
       nombre_barrio_norm || '_' || cod_dis AS key_join_nombre,
       printf('%02d_%03d', cod_dis, cod_bar) AS key_distrito_barrio
FROM kept

-- Demographic means and housing per zone and district.
WITH people AS (
    SELECT cod_barrio AS fk_cod_bar, coddis AS fk_cod_dis, avg(media) AS renta_media_hogar,
           avg(COLUMNS('^(.*)_de_(.*)')) AS "\1_\2"
    FROM silver_demography GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY @bucket(fk_cod_bar), fk_cod_bar, fk_cod_dis) AS id_fact_dem,
       people.*, pct_alquiler_principal, pct_propiedad_principal, viv_total::DOUBLE AS viv_total,
       viv_alquiler::DOUBLE AS viv_alquiler, viv_propiedad::DOUBLE AS viv_propiedad
FROM people LEFT JOIN silver_housing ON cod_bar = fk_cod_bar

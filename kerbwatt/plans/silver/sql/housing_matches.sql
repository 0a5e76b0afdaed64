-- Each housing row with its shares, and how often its names are reported and listed.
WITH reported AS (
    SELECT *, @tight_hyphen(distrito) || '|' || @spaced_hyphen(barrio) AS pair,
           viv_total - viv_no_principal AS viv_principal
    FROM housing_tenure_rows
), listed AS (
    SELECT @tight_hyphen(nomdis) || '|' || @spaced_hyphen(nombre) AS pair, count(*) AS times_listed,
           min(@bigint(cod_bar)) AS cod_bar, min(@bigint(coddis)) AS cod_dis,
           min(nombre) AS nombre_barrio, min(nomdis) AS nombre_distrito
    FROM zone_list GROUP BY pair
)
SELECT *, count(*) OVER (PARTITION BY pair) AS times_reported,
       viv_alquiler / nullif(viv_principal, 0) AS pct_alquiler_principal,
       viv_propiedad / nullif(viv_principal, 0) AS pct_propiedad_principal,
       viv_otro / nullif(viv_principal, 0) AS pct_otro_principal,
       pct_alquiler_principal + pct_propiedad_principal + pct_otro_principal AS pct_suma_principal,
       (abs(pct_suma_principal - 1) < 0.000001) IS TRUE AS adds_up
FROM reported LEFT JOIN listed USING (pair)

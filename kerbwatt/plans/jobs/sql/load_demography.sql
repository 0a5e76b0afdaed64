-- The range and mean over all zones of the six fixed measures and every other numeric indicator.
WITH fixed AS (
    UNPIVOT (SELECT * EXCLUDE (clave_barrio_dem, coddis, nombre_barrio, cod_barrio) FROM silver_demography)
    ON COLUMNS(*) INTO NAME indicator VALUE amount
), measures AS (
    SELECT indicator, amount FROM fixed
    UNION ALL SELECT indicator, weighted_mean FROM weighted_indicators ANTI JOIN fixed USING (indicator)
)
SELECT indicator AS column_name, count(amount) AS row_count, min(amount) AS min_value,
       max(amount) AS max_value, avg(amount) AS mean_value
FROM measures GROUP BY indicator

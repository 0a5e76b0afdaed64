-- Density-weighted zone means of every wholly numeric column.
WITH wanted AS (
    SELECT *, unnest((SELECT list(indicator) FROM discover_numeric_indicators WHERE is_numeric))
                  AS indicator
    FROM coded_sections WHERE cod_barrio IS NOT NULL
)
SELECT coddis, nombre_barrio, cod_barrio, indicator,
       coalesce(sum(number * weight) / nullif(sum(weight), 0), 0) AS weighted_mean
FROM wanted LEFT JOIN section_cells USING (nexo, indicator)
WHERE indicator != 'densidad_habitantes_ha'
GROUP BY ALL

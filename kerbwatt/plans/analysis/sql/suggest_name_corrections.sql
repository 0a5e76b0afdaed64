-- The nearest listed name in the district for each unmatched zone name.
WITH unmatched AS (
    SELECT @basic(distrito) AS distrito, @basic(barrio) AS barrio, count(*) AS n_puntos
    FROM dim_chargers WHERE cod_bar IS NULL AND barrio IS NOT NULL GROUP BY 1, 2
), listed AS (
    SELECT @basic(nomdis) AS district, @basic(nombre) AS sugerencia FROM zone_list
)
SELECT unmatched.*, sugerencia, levenshtein(barrio, sugerencia)::INTEGER AS distancia
FROM unmatched LEFT JOIN listed ON district = distrito AND levenshtein(barrio, sugerencia) <= 3
QUALIFY row_number() OVER (PARTITION BY distrito, barrio ORDER BY distancia, sugerencia) = 1

-- Every zone bids for each charger it needs; the best five bids per zone in the table win.
WITH zones AS (
    SELECT fk_cod_bar, scoring, puntos, num_puntos_recarga::BIGINT AS existentes
    FROM charger_payback JOIN zone_scorecard USING (fk_cod_bar)
), won AS (
    SELECT fk_cod_bar
    FROM (SELECT *, unnest(generate_series(1, puntos)) AS nth FROM zones WHERE scoring IS NOT NULL)
    QUALIFY row_number() OVER (ORDER BY @exact(scoring * puntos / (existentes + nth)) DESC, fk_cod_bar)
        <= (SELECT 5 * count(*) FROM zones)
)
SELECT zones.fk_cod_bar, puntos, existentes, count(won.fk_cod_bar) AS asignados
FROM zones LEFT JOIN won ON won.fk_cod_bar = zones.fk_cod_bar GROUP BY ALL

-- The correlation of every two criteria over the zones that have both.
WITH observed AS (
    SELECT fk_cod_bar, criterion, amount
    FROM zone_scorecard UNPIVOT INCLUDE NULLS (amount FOR criterion IN (
        demanda_ev, indice_juventud, no2_medio, num_puntos_recarga, pct_alquiler, renta_media,
        trafico_medio
    ))
)
SELECT a.criterion AS criterio_a, b.criterion AS criterio_b,
       count(a.amount + b.amount) AS n_barrios,
       if(isfinite(corr(a.amount, b.amount)), corr(a.amount, b.amount), NULL) AS correlacion
FROM observed AS a JOIN observed AS b ON a.fk_cod_bar = b.fk_cod_bar AND a.criterion < b.criterion
GROUP BY criterio_a, criterio_b

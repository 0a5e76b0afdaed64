-- Running totals in score order, cut into phases of five million.
SELECT row_number() OVER best AS puesto, fk_cod_bar, scoring, inversion_total,
       (sum(puntos) OVER best)::BIGINT AS puntos_acumulados,
       sum(inversion_total) OVER best AS inversion_acumulada,
       sum(margen_anual) OVER best AS margen_acumulado,
       ceil(inversion_acumulada / 5000000)::BIGINT AS fase
FROM charger_payback WHERE scoring IS NOT NULL
WINDOW best AS (ORDER BY scoring DESC, fk_cod_bar)

-- Dates with a reading, and the gaps between them, per site, pollutant and year.
WITH dated AS (
    SELECT DISTINCT id_estacion_site, magnitud, ano, try(make_date(ano, mes, dia)) AS measured
    FROM daily_readings
    WHERE id_estacion_site IS NOT NULL AND magnitud IS NOT NULL AND ano BETWEEN 1900 AND 2100
), spaced AS (
    SELECT *, measured - lag(measured) OVER series - 1 AS gap
    FROM dated WHERE measured IS NOT NULL
    WINDOW series AS (PARTITION BY id_estacion_site, magnitud, ano ORDER BY measured)
)
SELECT id_estacion_site, magnitud, ano, count(*) AS dias_con_dato,
       min(measured) AS primer_dia, max(measured) AS ultimo_dia,
       count(*) / dayofyear(make_date(ano, 12, 31)) AS pct_captura,
       count(*) FILTER (gap > 0) AS n_huecos, coalesce(max(gap), 0) AS hueco_max_dias
FROM spaced GROUP BY id_estacion_site, magnitud, ano

-- The last row sent for each site, pollutant and month.
WITH latest AS (
    SELECT id_estacion_site, magnitud, ano, mes, max(line_no) AS line_no, count(*) AS versions
    FROM typed_readings
    WHERE id_estacion_site IS NOT NULL AND magnitud IS NOT NULL AND ano IS NOT NULL AND mes IS NOT NULL
    GROUP BY ALL
)
SELECT latest.* EXCLUDE (versions), count(valor) AS dias_validos, avg(valor) AS media_mes, versions
FROM latest LEFT JOIN daily_readings USING (line_no) GROUP BY ALL

-- Mean NO2 and valid days per station and month of 2025 and 2026.
SELECT id_estacion_site, estacion, ano * 100 + mes AS id_tiempo,
       avg(valor) AS no2_media_mes, count(*) AS dias_validos
FROM daily_readings
WHERE magnitud = 8 AND ano IN (2025, 2026)
  AND id_estacion_site IS NOT NULL AND estacion IS NOT NULL AND mes IS NOT NULL
GROUP BY ALL

-- The join keys that occur more than once.
WITH counted(check_name, join_key, n) AS (
    SELECT 'zone_pair', @tight_hyphen(nomdis) || '|' || @spaced_hyphen(nombre), count(*)
    FROM zone_list GROUP BY 2
    UNION ALL SELECT 'housing_pair', pair, count(*) FROM housing_matches GROUP BY 2
    UNION ALL SELECT 'zone_name', @no_punct(nombre), count(DISTINCT @bigint(cod_bar))
    FROM zone_list GROUP BY 2
    UNION ALL SELECT 'station_site', estacion::TEXT, count(DISTINCT id_estacion_site)
    FROM typed_readings GROUP BY 2
    UNION ALL SELECT 'active_station', @bigint(estacion)::TEXT, count(*)
    FROM air_stations WHERE lower(@trimmed(situacion)) = 'alta' GROUP BY 2
)
SELECT * FROM counted WHERE n > 1 AND join_key IS NOT NULL

-- What each of the five lookups could not resolve.
WITH missed(lookup_name, district, item) AS (
    SELECT 'chargers', distrito, barrio FROM dim_chargers WHERE cod_bar IS NULL
    UNION ALL SELECT 'housing', distrito, barrio FROM housing_matches WHERE times_listed IS NULL
    UNION ALL SELECT 'sections', distrito_id, seccion_id FROM section_sheet_rows WHERE NOT has_zone
    UNION ALL SELECT 'demography', distrito_id, nombre_barrio FROM coded_sections WHERE cod_barrio IS NULL
    UNION ALL SELECT 'stations', NULL, estacion::TEXT FROM station_site_lists WHERE site_ids IS NULL
)
SELECT *, count(*) AS row_count FROM missed GROUP BY ALL

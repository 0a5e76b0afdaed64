-- The rows of each silver table, and how many of them fail each expectation.
SELECT table_name, expectation, row_count, row_count - passing AS failing_rows
FROM (
    SELECT 'dim_geografia', 'has_area', count(*), count(*) FILTER (area_m2 > 0) FROM dim_geography
    UNION ALL SELECT 'dim_puntos_recarga', 'zone_matched', count(*), count(cod_bar) FROM dim_chargers
    UNION ALL SELECT 'dim_puntos_recarga', 'has_power', count(*),
        count(*) FILTER (potencia_total_kw > 0) FROM dim_chargers
    UNION ALL SELECT 'dim_vehiculos', 'part_of_fleet', count(*),
        count(*) FILTER (vehiculos_eco_cero BETWEEN 0 AND total_vehiculos) FROM dim_fleet
    UNION ALL SELECT 'dim_vehiculos_historico', 'part_of_fleet', count(*),
        count(*) FILTER (vehiculos_eco_cero BETWEEN 0 AND total_vehiculos) FROM dim_fleet_history
    UNION ALL SELECT 'silver_vivienda_barrio_2021', 'homes_add_up', count(*),
        count(*) FILTER (viv_principal + viv_no_principal = viv_total) FROM silver_housing
    UNION ALL SELECT 'silver_vivienda_barrio_2021', 'shares_add_up', count(*),
        count(*) FILTER (abs(pct_suma_principal - 1) <= 1e-6) FROM silver_housing
    UNION ALL SELECT 'silver_indicadores_demograficos_barrio', 'has_income', count(*),
        count(*) FILTER (media > 0) FROM silver_demography
    UNION ALL SELECT 'silver_no2_barrio_mes', 'real_month', count(*),
        count(*) FILTER (mes BETWEEN 1 AND 12) FROM silver_air_quality
    UNION ALL SELECT 'silver_no2_barrio_mes', 'real_no2', count(*),
        count(*) FILTER (no2_media_mes_barrio >= 0) FROM silver_air_quality
    UNION ALL SELECT 'silver_trafico_barrio_mes_m40', 'has_traffic', count(*),
        count(*) FILTER (trafico_medio_laborable > 0) FROM silver_traffic
) AS outcomes(table_name, expectation, row_count, passing)

-- The rows and zones of each table and view of the star.
WITH loaded(table_name, row_count, zone_count) AS (
    SELECT 'dim_geografia', count(*), count(DISTINCT cod_bar) FROM dim_geography
    UNION ALL SELECT 'dim_tiempo', count(*), NULL FROM dim_calendar
    UNION ALL
    SELECT 'fact_indicadores_zonales', count(*), count(DISTINCT fk_cod_bar) FROM fact_zone_month
    UNION ALL SELECT 'fact_puntos_recarga', count(*), count(DISTINCT fk_cod_bar) FROM fact_chargers
    UNION ALL SELECT 'fact_demografia', count(*), count(DISTINCT fk_cod_bar) FROM fact_demography
    UNION ALL
    SELECT 'fact_vehiculos_historico', count(*), count(DISTINCT fk_cod_bar) FROM fact_fleet_history
    UNION ALL SELECT 'fact_calidad_aire', count(*), count(DISTINCT fk_cod_bar) FROM fact_air_quality
    UNION ALL SELECT 'fact_trafico', count(*), count(DISTINCT fk_cod_bar) FROM fact_traffic
    UNION ALL SELECT 'fact_scoring', count(*), count(DISTINCT fk_cod_bar) FROM fact_scores
    UNION ALL
    SELECT 'fact_prediccion_vehiculos', count(*), count(DISTINCT fk_cod_bar) FROM fleet_forecast
    UNION ALL SELECT 'v_scoring_barrio', count(*), count(DISTINCT fk_cod_bar) FROM zone_scorecard
    UNION ALL SELECT 'v_modelo_economico', count(*), count(DISTINCT fk_cod_bar) FROM charger_payback
)
SELECT * FROM loaded

-- For every audited key of the star, the list of its values in all rows.
WITH keyed(table_name, key_lists) AS (
    SELECT 'dim_geography', MAP {'primary': list(cod_bar::TEXT)} FROM dim_geography
    UNION ALL SELECT 'dim_calendar', MAP {'primary': list(id_tiempo::TEXT)} FROM dim_calendar
    UNION ALL SELECT 'fact_zone_month', MAP {
        'primary': list(id_fact::TEXT),
        'fk_cod_bar': list(fk_cod_bar::TEXT), 'fk_id_tiempo': list(fk_id_tiempo::TEXT)
    } FROM fact_zone_month
    UNION ALL SELECT 'fact_scores', MAP {
        'primary': list(id_fact::TEXT),
        'fk_cod_bar': list(fk_cod_bar::TEXT), 'fk_id_tiempo': list(fk_id_tiempo::TEXT)
    } FROM fact_scores
    UNION ALL SELECT 'fact_air_quality', MAP {
        'primary': list(id_fact_aire::TEXT),
        'fk_cod_bar': list(fk_cod_bar::TEXT), 'fk_id_tiempo': list(fk_id_tiempo::TEXT)
    } FROM fact_air_quality
    UNION ALL SELECT 'fact_traffic', MAP {
        'primary': list(id_fact_trafico::TEXT),
        'fk_cod_bar': list(fk_cod_bar::TEXT), 'fk_id_tiempo': list(fk_id_tiempo::TEXT)
    } FROM fact_traffic
    UNION ALL SELECT 'fact_chargers', MAP {
        'primary': list(id_fact_recarga::TEXT),
        'fk_cod_bar': list(fk_cod_bar::TEXT), 'grain': list(id_punto::TEXT)
    } FROM fact_chargers
    UNION ALL SELECT 'fact_demography', MAP {
        'primary': list(id_fact_dem::TEXT),
        'fk_cod_bar': list(fk_cod_bar::TEXT), 'grain': list(fk_cod_bar::TEXT)
    } FROM fact_demography
    UNION ALL SELECT 'fact_fleet_history', MAP {
        'primary': list(id_fact_veh_hist::TEXT),
        'fk_cod_bar': list(fk_cod_bar::TEXT), 'grain': list(fk_cod_bar || '|' || anio)
    } FROM fact_fleet_history
)
SELECT table_name, unnest(map_keys(key_lists)) AS key_name, unnest(map_values(key_lists)) AS key_values
FROM keyed

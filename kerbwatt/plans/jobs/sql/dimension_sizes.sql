-- The rows and years of the four dimension tables.
WITH loaded(table_name, row_count, found) AS (
    SELECT 'dim_puntos_recarga', count(*), NULL FROM dim_chargers
    UNION ALL SELECT 'dim_tiempo', count(*), list(DISTINCT anio) FROM dim_calendar
    UNION ALL SELECT 'dim_vehiculos', count(*), list(DISTINCT ejercicio) FROM dim_fleet
    UNION ALL SELECT 'dim_vehiculos_historico', count(*), list(DISTINCT ejercicio) FROM fleet_totals
)
SELECT table_name, row_count, array_to_string(list_sort(found), ',') AS year_list FROM loaded

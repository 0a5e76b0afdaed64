-- The fleet totals, and what the 2025 file did to each.
SELECT fleet_totals.*,
       CASE WHEN bool_and(file_year = 2025) THEN 'inserted'
            WHEN bool_or(file_year = 2025) THEN 'updated' ELSE 'kept' END AS merge_action
FROM fleet_totals JOIN clean_register USING (cod_barrio, cod_distrito, ejercicio)
WHERE fleet_totals.barrio IS NOT DISTINCT FROM clean_register.barrio
  AND fleet_totals.distrito IS NOT DISTINCT FROM clean_register.distrito
GROUP BY ALL

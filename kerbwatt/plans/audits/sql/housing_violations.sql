-- The housing rows that break a rule.
SELECT file_name, row_idx, distrito, barrio,
       viv_total, viv_no_principal, viv_propiedad, viv_alquiler, viv_otro,
       concat_ws(',',
           if(times_listed IS NULL, 'zone_found', NULL),
           if(times_listed * times_reported > 1, 'zone_unique', NULL),
           if(viv_principal IS NULL, 'main_dwellings', NULL),
           if(adds_up, NULL, 'shares_sum')) AS broken_rules
FROM housing_matches WHERE broken_rules != ''

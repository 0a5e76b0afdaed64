-- The zone codes of sites that are not on the map.
SELECT cod_bar AS fk_cod_bar FROM dim_chargers EXCEPT SELECT cod_bar FROM dim_geography

-- The five forms of every place name.
WITH spelt(raw_name) AS (
    SELECT unnest([barrio, distrito]) FROM charging_sites
    UNION SELECT barrio FROM vehicle_register
    UNION SELECT unnest([nombre, nomdis]) FROM zone_list
)
SELECT raw_name, @basic(raw_name) AS basic, @tight_hyphen(raw_name) AS tight_hyphen,
       @spaced_hyphen(raw_name) AS spaced_hyphen, @no_punct(raw_name) AS no_punct,
       @ascii_lower(raw_name) AS ascii_lower
FROM spelt WHERE raw_name IS NOT NULL

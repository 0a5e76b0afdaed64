-- The kW of each charging unit, from counted phrases or else from the highest rating mentioned.
WITH described AS (
    SELECT row_id, @bigint(no_equipos) AS units,
           @single_spaced(replace(lower(coalesce(caracteristicas_equipo, '')), ',', '.')) AS words
    FROM charging_sites
), found AS (
    SELECT row_id, units,
           regexp_extract_all(words, '[0-9]+ ?equipos?n? ?(de)? ?[0-9]+(\.[0-9]+)? ?kw') AS phrases,
           regexp_extract_all(words, '([0-9]+(\.[0-9]+)?) ?kw', 1)::DOUBLE[] AS ratings
    FROM described
), listed AS (
    SELECT row_id,
           flatten([repeat([regexp_extract(phrase, '([0-9.]+) ?kw', 1)::DOUBLE],
                           coalesce(try_cast(regexp_extract(phrase, '[0-9]+') AS BIGINT), 0))
                    FOR phrase IN phrases]) AS counted,
           list_max([kw FOR kw IN ratings IF kw != 22 OR len(ratings) = 1]) AS highest,
           greatest(coalesce(units, 1), 0) AS units
    FROM found
), chosen AS (
    SELECT row_id, CASE WHEN len(counted) > 0 THEN counted
                        WHEN highest IS NOT NULL THEN repeat([highest], units) END AS powers
    FROM listed
)
SELECT row_id, generate_subscripts(powers, 1) AS unit_no, unnest(powers) AS potencia_kw
FROM chosen

-- The valid days of every air reading.
WITH each_day AS (
    SELECT line_no, unnest(range(1, 32))::INTEGER AS dia,
           unnest([*COLUMNS('^d[0-9]{2}')]) AS figure, unnest([*COLUMNS('^v[0-9]{2}')]) AS flag
    FROM air_readings
)
SELECT typed_readings.*, dia, @comma(figure) AS valor
FROM typed_readings JOIN each_day USING (line_no)
WHERE @trimmed(flag) = 'V' AND valor IS NOT NULL

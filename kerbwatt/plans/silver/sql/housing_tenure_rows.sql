-- The zone rows of the housing files that have all five totals.
WITH totals AS (
    SELECT file_name, replace(upper_label, '  ', ' ') AS label, col_idx + 1 AS place
    FROM housing_labels WHERE col_idx > 2 AND lower_label = 'Total'
), places AS (
    SELECT file_name,
           min(place) FILTER (label = 'Total') AS whole,
           min(place) FILTER (label = 'No aplicable por ser vivienda no principal') AS secondary,
           min(place) FILTER (label = 'Propiedad') AS bought,
           min(place) FILTER (label = 'Alquiler') AS rented,
           min(place) FILTER (label = 'Otro régimen de tenencia') AS other
    FROM totals GROUP BY file_name
)
SELECT file_name, row_idx,
       @trimmed(regexp_replace(cells[2], '^[0-9]{2,}\.', '')) AS distrito,
       @trimmed(regexp_replace(cells[3], '^[0-9]{3,}\.', '')) AS barrio,
       @grouped_bigint(cells[whole]) AS viv_total,
       @grouped_bigint(cells[secondary]) AS viv_no_principal,
       @grouped_bigint(cells[bought]) AS viv_propiedad,
       @grouped_bigint(cells[rented]) AS viv_alquiler,
       @grouped_bigint(cells[other]) AS viv_otro
FROM housing_grid JOIN places USING (file_name)
WHERE whole + secondary + bought + rented + other IS NOT NULL
  AND row_idx >= 7 AND regexp_matches(@single_spaced(cells[3]), '^[0-9]{3,}\. ')

-- Every filled housing cell with the name of its column.
WITH joined AS (
    SELECT file_name, col_idx,
           coalesce(['FECHA_REF', 'DISTRITO_TXT', 'BARRIO_TXT'][col_idx + 1],
                    concat_ws('__', nullif(upper_label, ''), nullif(lower_label, ''))) AS label
    FROM housing_labels
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_name, label ORDER BY col_idx) - 1 AS repeats
    FROM joined
), filled AS (
    SELECT file_name, row_idx, (generate_subscripts(cells, 1) - 1)::INTEGER AS col_idx,
           unnest(cells) AS cell_text
    FROM housing_grid WHERE row_idx >= 7
)
SELECT file_name, row_idx, col_idx, if(repeats = 0, label, label || '_' || repeats) AS column_name,
       cell_text
FROM filled JOIN numbered USING (file_name, col_idx)
WHERE cell_text IS NOT NULL

-- The two header labels at every position that a housing file uses.
SELECT file_name, col_idx::INTEGER AS col_idx,
       coalesce(@trimmed(above[col_idx + 1]), '') AS upper_label,
       coalesce(@trimmed(below[col_idx + 1]), '') AS lower_label
FROM (
    SELECT file_name, unnest(range(max(len(cells)))) AS col_idx,
           any_value(cells) FILTER (row_idx = 5) AS above,
           any_value(cells) FILTER (row_idx = 6) AS below
    FROM housing_grid GROUP BY file_name
)

-- The cell of each zoned section under each column name of its file.
WITH headers AS (
    SELECT file_name, unnest(range(max(len(cells)))) + 1 AS place,
           any_value(cells) FILTER (row_idx = 4) AS above,
           any_value(cells) FILTER (row_idx = 5) AS below
    FROM section_indicator_grid GROUP BY file_name
), labelled AS (
    SELECT file_name, place, coalesce(nullif(@trimmed(below[place]), ''), above[place]) AS label
    FROM headers WHERE place NOT IN (1, 2, 6)
), leftmost AS (
    SELECT file_name, @sql_name(label) AS indicator, min(place) AS place FROM labelled GROUP BY ALL
)
SELECT nexo, indicator, cells[place] AS cell_text, @plain(cells[place]) AS number
FROM section_sheet_rows JOIN leftmost USING (file_name)
WHERE has_zone AND indicator != ''

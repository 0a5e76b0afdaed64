-- Exact row, null and distinct counts per register file and column, to check the estimates.
SELECT file_year, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count
FROM vehicle_register UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE file_year)))
GROUP BY ALL

-- Nulls and orphans in each foreign key.
SELECT table_name, key_name AS column_name, coalesce(any_value(len(key_values)), 0) AS row_count,
       coalesce(any_value(len(key_values) - list_count(key_values)), 0) AS null_rows,
       coalesce(sum(broken.row_count), 0)::BIGINT AS orphan_rows, count(key_value) AS orphan_keys,
       orphan_rows = 0 AS passed
FROM star_key_values LEFT JOIN key_violations AS broken USING (table_name, key_name)
WHERE key_name LIKE 'fk%' GROUP BY table_name, key_name

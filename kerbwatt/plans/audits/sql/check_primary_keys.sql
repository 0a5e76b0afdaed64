-- Nulls and repeats in each primary key and grain.
SELECT table_name, key_name AS key_kind, coalesce(any_value(len(key_values)), 0) AS row_count,
       coalesce(sum(broken.row_count) FILTER (key_value IS NULL), 0)::BIGINT AS null_rows,
       count(key_value) AS repeated_keys,
       coalesce(sum(broken.row_count - 1) FILTER (key_value IS NOT NULL), 0)::BIGINT AS surplus_rows,
       null_rows + repeated_keys = 0 AS passed
FROM star_key_values LEFT JOIN key_violations AS broken USING (table_name, key_name)
WHERE key_name IN ('primary', 'grain') GROUP BY table_name, key_name

-- The violations of each housing rule.
WITH counted AS (
    SELECT rule_name, count(broken_rules) AS violations
    FROM unnest(['zone_found', 'zone_unique', 'main_dwellings', 'shares_sum']) AS rules(rule_name)
    LEFT JOIN housing_violations ON contains(broken_rules, rule_name) GROUP BY rule_name
    UNION ALL
    SELECT 'row_count', abs(count(*) - (SELECT count(*) FROM zone_list)) FROM housing_tenure_rows
)
SELECT *, violations = 0 AS passed FROM counted

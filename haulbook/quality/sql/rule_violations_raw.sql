SELECT country, rule, count(*) AS row_count, count(*) FILTER (broken) AS violations,
    violations / row_count AS violation_share
FROM (
    UNPIVOT judged_lines
    ON missing_value, bad_date, bad_unit, bad_quantity, bad_material, unclassified_type
    INTO NAME rule VALUE broken
)
GROUP BY country, rule

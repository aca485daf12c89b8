SELECT rule, count(*) FILTER (broken) AS violations,
    count(*) FILTER (broken IS NOT TRUE AND has_null) AS undecided, violations = 0 AS passed
FROM (VALUES ('total_positive'), ('classes_not_negative'), ('total_covers_classes')) AS rules (rule)
LEFT JOIN (
    SELECT 'total_positive' AS rule, total_units <= 0 AS broken, total_units IS NULL AS has_null
    FROM stored_totals
    UNION ALL
    SELECT 'classes_not_negative', routine_units < 0 OR bonus_units < 0,
        routine_units IS NULL OR bonus_units IS NULL
    FROM stored_totals
    UNION ALL
    SELECT 'total_covers_classes', total_units < routine_units::HUGEINT + bonus_units,
        total_units IS NULL OR routine_units IS NULL OR bonus_units IS NULL
    FROM stored_totals
) USING (rule)
GROUP BY rule

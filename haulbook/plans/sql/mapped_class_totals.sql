SELECT country, year(real_day)::INTEGER AS process_year, month(real_day)::INTEGER AS process_month,
    delivery_class, count(*) AS row_count, sum(quantity::BIGINT * factor)::BIGINT AS class_units
FROM (SELECT DISTINCT * FROM lines)
JOIN unit_factors USING (unit)
JOIN (SELECT DISTINCT * FROM delivery_classes) USING (delivery_type)
WHERE country IS NOT NULL AND real_day IS NOT NULL AND quantity > 0 AND factor IS NOT NULL
GROUP BY ALL

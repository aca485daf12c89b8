SELECT country, process_date, transport_id, route_id, delivery_type, material_id, unit_price,
    quantity, unit, revision,
    CASE
        WHEN source = 'history' THEN 'kept'
        WHEN first_value(source) OVER oldest_first = 'resend' THEN 'inserted'
        WHEN first_value(unit) OVER oldest_first = unit
            AND first_value(unit_price) OVER oldest_first IS NOT DISTINCT FROM unit_price
            THEN 'unchanged'
        ELSE 'updated'
    END AS merge_action
FROM survivors
WHERE source IN ('history', 'resend')
WINDOW oldest_first AS (
    PARTITION BY country, process_date, transport_id, route_id, delivery_type, material_id, quantity
    ORDER BY revision
)
QUALIFY lead(revision) OVER oldest_first IS NULL

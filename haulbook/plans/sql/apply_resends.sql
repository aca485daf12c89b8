SELECT country, process_date, transport_id, route_id, delivery_type, material_id, unit_price,
    quantity, unit, revision
FROM (
    FROM lines
    UNION ALL
    FROM resent_lines WHERE country IS NOT NULL AND real_day IS NOT NULL
)
QUALIFY revision = max(revision) OVER (PARTITION BY country, real_day)

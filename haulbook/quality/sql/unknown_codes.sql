WITH delivered AS (
    UNPIVOT (SELECT route_id, unit, delivery_type FROM deliveries)
    ON unit, delivery_type INTO NAME column_name VALUE code
),
known AS (
    SELECT 'unit' AS column_name, unit AS code FROM unit_factors
    UNION
    SELECT 'delivery_type', delivery_type FROM delivery_classes
),
strangers AS (
    SELECT column_name, code, count(*) AS row_count, count(DISTINCT route_id) AS routes
    FROM delivered ANTI JOIN known USING (column_name, code)
    GROUP BY ALL
)
SELECT strangers.*, known.code AS suggested_code
FROM strangers
LEFT JOIN known ON known.column_name = strangers.column_name AND known.code = translate(
    trim(strangers.code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
)

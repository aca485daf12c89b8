WITH mended AS (
    SELECT transport_id, route_id, unit_price, quantity,
        translate(
            trim(COLUMNS('^(country|process_date|delivery_type|material_id|unit)$'), E' \t\r\n'),
            'abcdefghijklmnopqrstuvwxyz',
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        )
    FROM lines
    WHERE NOT is_valid
),
dated AS (
    SELECT *, try_strptime(replace(process_date, '-', ''), '%Y%m%d')::DATE AS real_day
    FROM mended
    WHERE regexp_full_match(process_date, '\d{4}-\d\d-\d\d|\d{8}') AND process_date >= '0001'
)
SELECT country, real_day AS process_date, transport_id, route_id, delivery_type, material_id,
    unit_price, quantity, unit
FROM dated
WHERE country IS NOT NULL AND transport_id IS NOT NULL AND route_id IS NOT NULL
    AND real_day IS NOT NULL AND quantity > 0 AND unit IN ('CS', 'ST')
    AND regexp_full_match(material_id, '[A-Z]{2}[0-9]{6}')

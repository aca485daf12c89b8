WITH staged AS (
    SELECT country,
        CASE
            WHEN missing_value THEN 'missing_value'
            WHEN bad_date THEN 'bad_date'
            WHEN bad_unit THEN 'bad_unit'
            WHEN bad_quantity THEN 'bad_quantity'
            WHEN bad_material THEN 'bad_material'
            WHEN 1 < row_number() OVER (
                PARTITION BY is_valid, country, process_date, transport_id, route_id, delivery_type,
                    material_id, quantity
            ) THEN 'duplicate'
            WHEN year(real_day) <> 2025 THEN 'out_of_range'
            WHEN unclassified_type THEN 'unclassified_type'
            ELSE 'counted'
        END AS stage
    FROM judged_lines
)
SELECT country, count(*) AS rows_in,
    count(*) FILTER (stage = 'missing_value') AS missing_value,
    count(*) FILTER (stage = 'bad_date') AS bad_date,
    count(*) FILTER (stage = 'bad_unit') AS bad_unit,
    count(*) FILTER (stage = 'bad_quantity') AS bad_quantity,
    count(*) FILTER (stage = 'bad_material') AS bad_material,
    count(*) FILTER (stage = 'duplicate') AS duplicate,
    count(*) FILTER (stage = 'out_of_range') AS out_of_range,
    count(*) FILTER (stage = 'unclassified_type') AS unclassified_type,
    count(*) FILTER (stage = 'counted') AS counted
FROM staged
GROUP BY country

WITH numbers AS (
    SELECT file_name, column_name, fields[place] AS content,
        CASE column_name
            WHEN 'unit_price' THEN try_cast(
                regexp_extract(content, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                AS DECIMAL(10, 2)
            ) IS NULL
            ELSE try_cast(regexp_extract(content, '^[+-]?[0-9]+$') AS INTEGER) IS NULL
        END AS lost
    FROM (
        SELECT file_name, fields, unnest([3, 4, 7, 8]) AS place,
            unnest(['transport_id', 'route_id', 'unit_price', 'quantity']) AS column_name
        FROM csv_fields
        WHERE line_no > 1
    )
    WHERE content <> ''
)
SELECT file_name, column_name, count(*) AS sent_values, count(*) FILTER (lost) AS lost_values,
    min(content) FILTER (lost) AS example
FROM numbers
GROUP BY file_name, column_name
HAVING lost_values > 0

WITH sales AS (
    SELECT DISTINCT *
    FROM lines
    WHERE is_routine AND country IS NOT NULL AND real_day IS NOT NULL AND good_material
        AND unit_price > 0
),
daily AS (
    SELECT country, material_id, real_day, unit_price
    FROM sales
    GROUP BY country, material_id, real_day, unit_price
    QUALIFY 1 = row_number() OVER (
        PARTITION BY country, material_id, real_day ORDER BY count(*) DESC, unit_price DESC
    )
),
stretches AS (
    SELECT *,
        row_number() OVER (PARTITION BY country, material_id ORDER BY real_day)
        - row_number() OVER (PARTITION BY country, material_id, unit_price ORDER BY real_day)
        AS stretch
    FROM daily
)
SELECT country, material_id, min(real_day) AS valid_from,
    lead(min(real_day)) OVER in_order AS valid_to, unit_price AS list_price,
    lag(unit_price) OVER in_order AS previous_price, count(*) AS observed_days
FROM stretches
GROUP BY country, material_id, unit_price, stretch
WINDOW in_order AS (PARTITION BY country, material_id ORDER BY min(real_day))

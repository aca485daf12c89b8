WITH assortments AS (
    SELECT route_id, date_trunc('month', real_day) AS start, list(DISTINCT material_id) AS taken
    FROM lines
    WHERE route_id IS NOT NULL AND real_day IS NOT NULL AND good_material AND quantity > 0
    GROUP BY ALL
),
compared AS (
    SELECT *,
        if(lag(start) OVER months = start - INTERVAL 1 MONTH, lag(taken) OVER months, []) AS prior,
        coalesce(flatten(list(taken) OVER (
            months ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )), []) AS ever
    FROM assortments
    WINDOW months AS (PARTITION BY route_id ORDER BY start)
)
SELECT route_id, year(start)::INTEGER AS process_year, month(start)::INTEGER AS process_month,
    len(taken) AS materials,
    len([material FOR material IN taken IF NOT list_contains(prior, material)]) AS gained,
    len([material FOR material IN prior IF NOT list_contains(taken, material)]) AS lost,
    len([material FOR material IN taken IF NOT list_contains(ever, material)]) AS first_time
FROM compared

WITH daily AS (
    SELECT route_id, material_id, process_date, sum(units)::DOUBLE AS size,
        (
            process_date
            - lag(process_date) OVER (PARTITION BY route_id, material_id ORDER BY process_date)
        )::DOUBLE AS gap
    FROM counted
    WHERE is_routine AND process_year = 2025
    GROUP BY route_id, material_id, process_date
)
SELECT route_id, material_id, count(*) AS demand_days,
    list_reduce(
        list(size ORDER BY process_date), lambda so_far, fresh: 0.9 * so_far + 0.1 * fresh
    ) AS size_level,
    list_reduce(
        list(gap ORDER BY process_date)[2:], lambda so_far, fresh: 0.9 * so_far + 0.1 * fresh
    ) AS gap_level,
    size_level / gap_level AS daily_rate
FROM daily
GROUP BY route_id, material_id
HAVING count(*) >= 2

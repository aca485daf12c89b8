WITH gaps AS (
    SELECT *, lead(real_day) OVER (PARTITION BY route_id ORDER BY real_day) - real_day AS gap
    FROM (SELECT DISTINCT route_id, real_day FROM lines)
    WHERE route_id IS NOT NULL AND year(real_day) = 2025
)
SELECT route_id, count(*) AS visits, min(real_day) AS first_visit, max(real_day) AS last_visit,
    avg(gap) AS mean_gap, max(gap)::INTEGER AS longest_gap,
    first(real_day ORDER BY gap DESC, real_day) FILTER (gap IS NOT NULL) AS longest_gap_start,
    coalesce(DATE '2025-12-31' - last_visit > longest_gap, false) AS overdue
FROM gaps
GROUP BY route_id

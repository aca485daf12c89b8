WITH held AS (FROM stored_totals),
due AS (SELECT * EXCLUDE (process_year, process_month, has_bonus) FROM totals),
sides AS (
    SELECT 'held' AS side, * FROM held
    UNION ALL SELECT 'due', * FROM due
    UNION ALL SELECT 'both', * FROM (FROM held INTERSECT ALL FROM due)
),
slices AS (
    SELECT country, process_date,
        count(*) FILTER (side = 'held') AS stored_rows,
        count(*) FILTER (side = 'due') AS source_rows,
        count(*) FILTER (side = 'both') AS matching_rows,
        coalesce(sum(total_units) FILTER (side = 'due'), 0)::BIGINT
            - coalesce(sum(total_units) FILTER (side = 'held'), 0)::BIGINT AS unit_change
    FROM sides
    GROUP BY country, process_date
)
SELECT *,
    CASE
        WHEN stored_rows = 0 THEN 'unpublished'
        WHEN source_rows = 0 THEN 'stale'
        WHEN matching_rows = stored_rows AND matching_rows = source_rows THEN 'current'
        ELSE 'outdated'
    END AS status
FROM slices
